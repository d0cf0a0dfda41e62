"""Spark SQL expression builders.

These expressions span twenty factors or thirty-four features. They are built as SQL strings,
which take a single JVM call, whereas the `Column` API needs several calls per operator.
Unless a docstring says otherwise, every `str` argument is a column name or a SQL expression.
"""
