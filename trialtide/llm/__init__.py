"""Text corpus preparation for language model training: filter, deduplicate, score, mix and pack.

Operators take a DataFrame with `doc_id` and `text` columns, plus `source` where required. The `jobs` module runs
each operator on a directory of tables. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Texts are never truncated. Empty input produces an empty result with the usual schema.
- IDs may be null or duplicated. When the smallest ID is selected, nulls sort last.
- Operators that add columns overwrite input columns of the same name; other operators ignore those columns.
"""
