"""Readers: corpus tables, text files on disk, point tables and vector text."""
