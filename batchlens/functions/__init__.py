"""Column expressions: rounding, missing values, keyed draws, rule score, text."""
