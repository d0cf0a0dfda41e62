"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns and return its rows with
additional columns. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- A word is a run of characters other than space and U+0009 to U+000D.
- Null ids, duplicate ids and duplicate rows are allowed. Each input row produces one output row.
- Other columns pass through. An input column with the same name as a result column is overwritten.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires
retrying its running tasks.
"""
