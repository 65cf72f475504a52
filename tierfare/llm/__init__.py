"""Operators that prepare text and vectors for language-model training.

Each module holds one operator with its general interface and, at its end,
the job that applies it to a folder of tables.  Nothing outside this
subpackage imports it.
"""
