"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`. All operators share
the following contract; their docstrings describe any additional rules:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- `doc_id` may be null or duplicated. Each input row produces one output row.
- Other columns are never read. Added columns overwrite existing columns with the same name.
"""

from solvelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
