"""Text corpus preparation for language model training: filter, deduplicate, search, tokenise, pack.

All operators follow these conventions and document any additional ones:

- A document table has ``doc_id`` and ``text`` columns. Other columns may have any name: reports ignore
  them and filters pass them through.
- Null text is treated as an empty string, and texts are always processed in full.
- Rows with a null ``doc_id`` are dropped.
- Empty input produces an empty result.

Nothing else in the library imports this package.
"""
