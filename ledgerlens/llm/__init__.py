"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
no other columns unless configured to, so additional columns can have any name.
"""
