"""Operators that prepare text for training a language model.

Documents are rows with a ``doc_id`` (long) and a ``text``. Operators that add columns overwrite
existing columns of the same name and pass all others through. ``queries`` applies each
operator to a data folder. The rest of the library does not depend on this package.
"""
