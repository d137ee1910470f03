"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function over DataFrames with its own
columns and options.  ``gridload.llm.queries`` applies them with production
settings to whole tables (``documents``, ``pages``, ``conversations``).
"""
