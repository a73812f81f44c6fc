"""Operators that turn a table of crawled documents into training data for language models."""
