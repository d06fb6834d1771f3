"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, and follows these rules:

- Null text is treated as an empty string. Rows with a null ``doc_id`` have no key and are dropped.
- Empty input gives an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names.
- Texts are never truncated.

Each operator documents how it handles ties and duplicate rows. Nothing else in the library
depends on this package.
"""
