"""Batch jobs that load documents from scans into the data lake, warehouse and views."""
