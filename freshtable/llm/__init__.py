"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Nothing else in the library depends on this package.
"""
