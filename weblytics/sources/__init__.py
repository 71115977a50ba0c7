"""Readers for parquet tables, text folders, rating exports and saved stage files."""
