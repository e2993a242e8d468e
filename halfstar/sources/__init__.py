"""Readers for the input tables and text files, and the output folders that jobs publish to."""
