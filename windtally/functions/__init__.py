"""Column expressions shared by the operators: window maths, JSON binding and text layout."""
