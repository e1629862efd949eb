"""Operators that prepare text corpora for training language models.

Spark partitions, groups and joins the corpus; within a task, NumPy processes whole Arrow batches.
Nothing else in the library imports this subpackage.
"""
