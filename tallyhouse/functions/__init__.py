"""Column expressions for the text, date, money and unit formats used in the source feeds."""
