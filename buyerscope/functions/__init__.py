"""Column functions: exact rounding, rule labels and name folding."""
