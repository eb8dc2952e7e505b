"""Operators for preparing language-model training data: quality, copies, leaks, mixing, scoring and output."""
