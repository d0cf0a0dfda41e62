"""Estimators and transformers for use in `pyspark.ml` pipelines.

A model is any transformer that appends `p_low`, `p_medium` and `p_high` to rows of raw factors.
Evaluation, stress tests, attribution and scenario analysis work with any such model.
"""
