"""Operators that turn raw text, page and vector tables into training data."""
