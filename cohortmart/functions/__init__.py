"""Column expressions for text, numbers, terms and the academic calendar."""
