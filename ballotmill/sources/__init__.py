"""Readers and writers for tables, directory trees, the store and the shared work directory."""
