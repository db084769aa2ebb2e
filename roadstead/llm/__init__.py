"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; `queries` applies each to a dataset directory. Unless
documented otherwise, all functions follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full. A task holds a few megabytes of text at a time, or one longer text.
- Functions read only their documented columns, so other columns can have any name.
- A "per row" result has one row for each input row, including duplicates and rows with null ids.
- Empty input produces an empty result with the same output schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor loss.
- If the session has no byte limit for Arrow batches, a small one is set.
"""
