"""Text corpus preprocessing for language-model training.

Operators read ``doc_id`` and ``text`` from a DataFrame and ignore all other columns, regardless of
their names. Nothing else in the library depends on this package.
"""
