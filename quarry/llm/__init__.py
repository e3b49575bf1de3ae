"""Operators for preparing text corpora to train language models.

Each module holds one operator with its own interface; :mod:`quarry.llm.jobs`
applies them to the tables ``documents``, ``labels``, ``pages`` and
``embeddings`` of a data folder.
"""
