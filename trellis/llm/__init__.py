"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` reads
the input tables and returns the digest each operator is judged by. Nothing
outside this package imports it.
"""
