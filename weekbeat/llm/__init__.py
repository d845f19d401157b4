"""Corpus preprocessing for language-model training: scoring, deduplication and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Every input row produces a result, including duplicate rows and rows with a null ID.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result.
- Documents are processed whole, so task memory scales with the longest document, not table size.
"""
