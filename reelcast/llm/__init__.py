"""Operators that turn a raw document collection into training data, and the queries that apply them."""
