"""Column expressions and executor-side NumPy helpers for batches of vectors."""
