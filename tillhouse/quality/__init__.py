"""Data quality audits that profile and validate documents and tables before downstream use."""
