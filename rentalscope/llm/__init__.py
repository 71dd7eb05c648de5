"""Prepare a text corpus for language-model training: cleaning, deduplication and mixing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Rows that share an id are treated as one document, and rows without an id are assigned one; see
  ``corpus.ensure_unique_ids``.
- Other columns pass through. An input column with the same name as a result column is overwritten.
- Texts are processed whole, regardless of length. A task holds a bounded batch in memory, or a
  single text that exceeds the bound.
"""
