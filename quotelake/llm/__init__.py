"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators take tables with the columns ``doc_id``,
``text`` and ``source`` (documents), ``url`` and ``html`` (pages) or ``vec_id`` and ``embedding`` (vectors).
Other columns pass through regardless of name; an output column overwrites an input column with the same name.
"""
