"""Prepare a text corpus for training language models: filter, deduplicate and tokenize it.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and reads no other column, so extra
columns may have any name. Null text is treated as empty, text is never truncated, and empty input
produces empty output. Results have one row per input row, including duplicate rows and rows with
a null ``doc_id``.
"""
