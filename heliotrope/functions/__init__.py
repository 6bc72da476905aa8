"""Column expressions: calendar parts, cyclical encodings, error metrics."""
