"""Column expressions shared by the operators: JSON codec, strict text parsing, comparisons."""
