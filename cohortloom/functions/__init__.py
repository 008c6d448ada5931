"""Column expressions for date arithmetic, money, text normalisation and JSON."""
