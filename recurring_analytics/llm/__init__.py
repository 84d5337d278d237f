"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: exact top-k
vector search, repeated-passage removal, license scans, benchmark
decontamination, personal data, quality selection, token stores, web archives,
sequence packing and near-duplicate groups. ``queries`` applies them to the
tables of a folder.
"""
