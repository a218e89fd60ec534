"""Readers and writers: declared table schemas, JSON lines, key-count files, stores and graph files."""
