"""Streaming jobs that incrementally update stored results, handling out-of-order and arbitrarily late rows.

Each job keeps its checkpoint and tables in one directory and can be stopped and restarted at any time. No
job drops rows behind a watermark; state that never expires grows with the data and is stored on disk.
"""
