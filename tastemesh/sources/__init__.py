"""Readers and writers for tables, text files, versioned outputs and checkpoints."""
