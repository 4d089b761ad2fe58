"""Data I/O: explicit schemas, input files, stored tables and shared scratch space."""
