"""Preparation of text corpora for language-model training, over tables of documents.

Every operator takes DataFrames and column names and returns a DataFrame; `jobs`
holds the named jobs over a folder of tables.
"""
