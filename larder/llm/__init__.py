"""Operators that turn a web-scale text corpus into language-model training data."""
