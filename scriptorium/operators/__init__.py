"""Operators: DataFrame-to-DataFrame functions over texts, citations, counts and replies."""
