"""Column expressions built only from Spark built-in functions and independent of the session time zone.

Functions ending in ``_sql`` return SQL strings. The library prefers strings when building many columns, since
parsing an expression takes one JVM call while the Column API takes about ten per operator.
"""
