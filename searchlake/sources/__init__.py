"""Readers and writers for input tables, line-delimited files, CSV part files, landing areas and stored tables."""
