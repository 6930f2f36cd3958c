"""Sinks for job output: the data lake, the warehouse and keyed tables."""
