"""Preparation of text corpora for language-model training: dedup, filtering, mixing, packing.

Each module holds one operator with its own general interface. ``queries`` applies
them to the tables of one folder. Nothing outside this subpackage imports it.
"""
