"""Column expressions and executor-side vector arithmetic."""
