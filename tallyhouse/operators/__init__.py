"""Generic DataFrame operators that are independent of the sales model."""
