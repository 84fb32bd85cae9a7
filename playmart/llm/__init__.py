"""Text corpus preparation for language models: cleaning, deduplication, decontamination and tokenization.

Operators take DataFrames of documents with the columns ``doc_id`` and ``text``. Null text is always treated as
an empty string. Nothing else in the library depends on this package.
"""
