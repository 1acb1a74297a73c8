"""Column expressions shared by the operators: parsing, calendar and numeric helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
