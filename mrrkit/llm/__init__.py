"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; :mod:`mrrkit.llm.queries` applies
them, with production parameters, to the tables of a source folder.
"""
