"""Readers and writers: XML dumps, text and delimited files, Parquet tables, sinks."""
