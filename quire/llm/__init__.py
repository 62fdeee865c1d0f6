"""Operators that prepare text collections for training language models.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to the tables ``documents``, ``benchmark``, ``labels``,
``embeddings`` and ``pages``.  Spark partitions and shuffles the rows; inside a
task, numpy works on Arrow batches.
"""
