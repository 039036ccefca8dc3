"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
the operators to the corpus tables of a folder.
"""
