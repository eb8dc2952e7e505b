"""Column expressions: numbers, dates, text and sizes."""
