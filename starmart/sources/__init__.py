"""Readers and writers: Parquet tables, CSV files, SAS7BDAT extracts and the label catalog."""
