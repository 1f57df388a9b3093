"""Column functions: pure Column -> Column helpers used by the operators."""
