"""Operators that turn a table of documents into training data for a language model.

A *documents* table has an integer ``doc_id`` and a ``text``; mixing also needs a ``source``. Every
operator reads the full text and treats null text as empty. IDs may be null or duplicated: each row
is a separate document. Operators that report on documents ignore all other columns. Those that
return documents pass the other columns through, unless a name collides with an added column.

Nothing else in the library depends on this package.
"""
