"""Text corpus preprocessing for language-model training.

Operators take DataFrames with a ``doc_id`` and the columns listed in their docstrings. Any other
column is ignored or passed through unchanged, regardless of its name. ``jobs`` applies each
operator to the tables in a directory. Nothing in the rest of the library depends on this package.
"""
