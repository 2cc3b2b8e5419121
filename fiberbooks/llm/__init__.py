"""Text preprocessing for language-model training: filtering, deduplication, redaction, mixing, tokenization, archiving.

The operators take a DataFrame with `doc_id` and `text` and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so executor loss only requires recomputation.

Nothing else in the library imports this package.
"""
