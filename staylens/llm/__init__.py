"""Text corpus preparation for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
