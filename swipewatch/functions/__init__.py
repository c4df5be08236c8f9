"""Column expressions: time arithmetic, risk rules and safe arithmetic."""
