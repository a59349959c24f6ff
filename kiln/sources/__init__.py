"""Readers and cleaners for stored tables, archives and image files."""
