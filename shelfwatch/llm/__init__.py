"""Preparation of text corpora for model training: filters, deduplication, search, mixing and packing.

Each module holds one operator that takes and returns DataFrames.
``queries`` applies them to the tables of a data folder.
"""
