"""Text preprocessing for language model training: extraction, filtering, deduplication, packing.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``; pages have ``page_id``,
``url`` and ``html``; conversations have ``conv_id``, ``turn``, ``role`` and ``text``. Null text is
treated as empty, and empty input produces empty output. Extra columns may have any name: each
operator either ignores them or passes them through unchanged, as noted in its docstring.
"""
