"""Column expressions and the channel catalogue."""
