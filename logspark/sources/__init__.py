"""Readers and parsers: raw tables and lines in, typed DataFrames out."""
