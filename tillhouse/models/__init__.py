"""Forecasting, scoring and segmentation models built from orders, invoices and reports."""
