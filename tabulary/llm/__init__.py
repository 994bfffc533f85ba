"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface and an entry point
that applies it to the tables of a data folder. Nothing else in the library
depends on this subpackage.
"""
