"""Column expressions for date arithmetic, numeric calculations and parsing."""
