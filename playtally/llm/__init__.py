"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Each
defines its own handling of ties, null ids and duplicate rows, and all follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result.
- Extra columns are ignored, regardless of name. Reports omit them, and filters pass all columns
  through unchanged.
- Intermediate results are written as Parquet tables under ``spark.checkpoint.dir``, so they
  survive executor loss.
"""
