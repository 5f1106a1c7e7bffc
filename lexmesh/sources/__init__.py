"""Readers and writers: the raw tables, adjacency parsing, text files."""
