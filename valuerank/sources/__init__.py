"""Readers and writers for table directories, CSV input, JSON records and the versioned store."""
