"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator that takes DataFrames and parameters, and one
job that applies it to a folder of tables (``documents``, ``embeddings``,
``benchmark``, ``labels``).
"""
