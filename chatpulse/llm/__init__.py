"""Operators that prepare text for training language models: exact and near
deduplication, token counts, web archives, URL and quality filters, packing and
language-model scoring.  ``queries`` applies each one to a folder of tables."""
