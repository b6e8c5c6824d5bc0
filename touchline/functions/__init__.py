"""Spark SQL expression builders.

They take and return SQL strings, so the same definition works in both ``selectExpr`` and a stored view.
"""
