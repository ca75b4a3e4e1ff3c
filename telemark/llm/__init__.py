"""Text preprocessing for language-model training: filtering, deduplication, masking and packing.

Operators read an integer `doc_id` column and a `text` column, and handle edge cases consistently:

- Other columns are ignored, regardless of their names or values.
- Null text is treated as an empty string. Texts are never truncated.
- Rows with a null id are dropped, since the output could not reference them.
- Rows are deduplicated by id. If their texts differ, the lexicographically greatest is kept.
- Empty input produces an empty result with the usual schema.
"""
