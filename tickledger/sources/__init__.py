"""Readers and writers: line tables, text files and the partitioned fact table."""
