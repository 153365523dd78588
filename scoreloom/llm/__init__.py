"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as empty, and long texts are never truncated.
* Rows with a null ``doc_id`` are dropped because they cannot be identified in the output.
* Rows are deduplicated by ``doc_id``, keeping the one whose text sorts first (nulls last).
* Ties are broken by the lowest ``doc_id``.
* Empty input produces empty output.
* Extra columns are never read, regardless of name. Operators that return documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
