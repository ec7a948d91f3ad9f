"""Explicit schemas, readers and writers. Writers never overwrite or delete existing files."""
