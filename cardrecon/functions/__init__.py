"""Column expressions: identifiers, money, dates, text, JSON responses and display formats.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
