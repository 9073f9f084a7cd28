"""Readers and writers: Parquet tables, stored feed responses, landed CSV exports and the article archive."""
