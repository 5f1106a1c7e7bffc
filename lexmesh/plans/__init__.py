"""Whole jobs over a data folder: corpus and graph reports, command-line batch
jobs, and incremental maintenance of stored results."""
