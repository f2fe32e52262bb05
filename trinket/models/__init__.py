"""The NumPy arithmetic that tasks apply to one batch of rows."""
