"""I/O utilities for reading input tables and writing results and intermediate tables."""
