"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator; `queries` applies them to the corpus tables.
"""
