"""Readers and writers: landed tables and files in, tables and JSON lines out."""
