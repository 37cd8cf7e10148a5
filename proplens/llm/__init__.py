"""Preparing text corpora for language-model training: near-duplicates,
quality and toxicity, licences, benchmark overlap, mixing and token files.

Every operator is a function from DataFrames to a DataFrame; ``queries`` applies
them to the tables of a data folder.
"""
