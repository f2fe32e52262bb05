"""Operators that turn raw text into training data for language models.

Unless documented otherwise, null text is treated as an empty string, other columns pass through,
output columns overwrite input columns of the same name, and empty input produces an empty result
with the usual schema.
"""
