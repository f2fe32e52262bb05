"""Readers and writers for tables, file directories, CSV, JSON and checkpoints."""
