"""Preparation of text corpora for language-model training.

Each module holds one operator as functions on DataFrames; :mod:`creamline.llm.queries`
applies them to the tables of a corpus folder.
"""
