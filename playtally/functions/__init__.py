"""Column expressions and date arithmetic. Nothing here reads or shuffles data."""
