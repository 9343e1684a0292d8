"""Warehouse jobs, grouped by purpose."""
