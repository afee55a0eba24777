"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where it matters,
``source`` or ``lang``) and returns a DataFrame; ``queries`` applies them to the tables of a
source folder.  Nothing outside this subpackage imports it.
"""
