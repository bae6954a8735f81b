"""Text corpus preprocessing for language-model training: cleaning, deduplication, classification and token output.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Every input row is returned once, with all its columns. An output column overwrites an input column of the same name.
- Null text is treated as an empty string.
- A null ``doc_id`` is preserved and sorts last.
- Rows with the same id and text get the same result. Rows that share only the id are distinct documents.
- Empty input produces an empty DataFrame with the usual output schema.

To avoid skew, the rows for a frequent text, line or passage are never sent to a single task. They are aggregated
before the shuffle, and the aggregate is materialized and joined back, so Spark can split the hot key's partition
across tasks.
"""
