"""Readers and writers: lake tables, delimited files, archives and databases."""
