"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of *documents* with at least ``doc_id BIGINT`` and ``text``. Those that
add columns overwrite existing columns of the same name and preserve all others. Empty input always
produces empty output. The rest of the library does not depend on this package.
"""
