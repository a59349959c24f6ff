"""Column expressions and per-batch NumPy helpers."""
