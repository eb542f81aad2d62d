"""Preparing text corpora for training: tokens, shards, duplicates, filters and search.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a folder.
"""
