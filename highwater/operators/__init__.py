"""Reusable operators that take DataFrames and return DataFrames or fitted parameters. They do not handle file paths."""
