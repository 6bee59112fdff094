"""Operators that prepare text and web data for training language models."""
