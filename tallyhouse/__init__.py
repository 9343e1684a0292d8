"""A sales data warehouse on Spark: validated loads, invoice settlement and reporting."""

__version__ = "0.1.0"
