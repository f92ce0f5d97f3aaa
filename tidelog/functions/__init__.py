"""Column expressions: tokenizing, vote parsing, transaction decoding, formats.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python.
"""
