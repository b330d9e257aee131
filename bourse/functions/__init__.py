"""Column expressions shared by the operators: parsing, local time, rounding and labels."""
