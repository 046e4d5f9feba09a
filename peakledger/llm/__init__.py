"""Jobs that prepare text corpora for training language models. Nothing else in the library depends on them.

Each module defines an operator (a DataFrame transformation), followed by the job that applies it to a directory of
Parquet tables: ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``pages``.

Unless documented otherwise, an operator reads only ``doc_id`` and ``text``, treats null text as empty, processes text
of any length without truncation, and returns one row per input row, including duplicate rows and null ids. Empty input
produces an empty result. Other columns are ignored regardless of name, and functions that filter or rewrite documents
pass them through.
"""
