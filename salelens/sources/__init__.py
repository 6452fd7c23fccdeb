"""Data sources and storage: readers, tables and shared scratch space."""
