"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as an empty string, and long text is never truncated.
* Every row is a document, including duplicate rows and rows with a null ID.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored regardless of their names; filter operators pass them through unchanged.
"""
