"""Readers and writers for datasets, folders of files and stored tables."""
