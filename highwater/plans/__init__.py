"""Batch jobs. Each takes a SparkSession and the input data directory, and returns its result.

Jobs that write output also take `out_dir`; if it is omitted, they write to a new directory under
`spark.checkpoint.dir`. For jobs that take `settings`, the values quoted in the docstring are the defaults.
"""
