"""Column expressions and formulas shared by the operators."""
