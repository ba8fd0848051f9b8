"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the job that applies
it to a tables folder. Nothing outside this package imports it.
"""
