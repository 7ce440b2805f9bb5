"""Operators that prepare text for training language models: label, filter, deduplicate, sample, tokenise, search.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have a ``text`` column and, where an identifier is needed, an integer ``doc_id``.
- Words are delimited by ASCII whitespace. Null text is treated as empty.
- Texts are never truncated. Empty input produces an empty DataFrame with the usual output schema.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Results are deterministic for a given input and seed, regardless of partitioning, so task retries are safe.
"""
