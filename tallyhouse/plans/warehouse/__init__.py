"""Warehouse lifecycle operations: create, build, clear and publish."""
