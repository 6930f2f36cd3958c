"""Spark data lake, warehouse and analytics jobs for a multi-tenant e-commerce platform."""

__version__ = "0.1.0"
