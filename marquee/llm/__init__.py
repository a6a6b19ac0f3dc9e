"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
needed, ``source``) and returns a DataFrame.  ``queries`` applies them to a
folder of tables.
"""
