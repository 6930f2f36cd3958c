"""Sales, billing, inventory and customer reports built from the nested source tables."""
