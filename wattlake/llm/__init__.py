"""Operators that prepare text and embeddings as training data."""
