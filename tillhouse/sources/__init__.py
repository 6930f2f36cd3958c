"""Readers for scan pages, query results, Parquet tables and the catalog."""
