"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
:mod:`tillflow.llm.jobs` applies them to the stored ``documents`` and
``embeddings`` tables.
"""
