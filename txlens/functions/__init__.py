"""Column expressions for money, time and transfer messages, using only built-in Spark functions."""
