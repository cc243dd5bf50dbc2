"""Operators that turn a large text corpus into training data. No other package depends on them."""
