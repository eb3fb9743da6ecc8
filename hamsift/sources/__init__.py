"""Readers and writers for tables, labelled text files, collections and stored results."""
