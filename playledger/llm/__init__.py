"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``) and returns a
DataFrame keyed by ``doc_id``. Only the named columns are read, so further columns of
the input, whatever their names, never reach an operator's own columns.
"""
