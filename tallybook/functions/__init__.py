"""Column expressions for dates, periods, money, CSV fields and report names, using only built-in Spark functions."""
