"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of tables, one function per job.
"""
