"""Small, single-purpose jobs for common queries. Each demonstrates one building block of the larger reports."""
