"""Readers and writers: Parquet tables, CSV files, JSON messages and topics."""
