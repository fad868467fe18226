"""Prepare a text corpus for training a language model: filter, deduplicate, score, mix and tokenize it.

The operators take DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. ``queries`` applies each
operator to the tables in a data directory. The rest of the library doesn't depend on this package.
"""
