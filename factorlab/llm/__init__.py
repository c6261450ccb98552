"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames with a text column and returns
DataFrames: duplicate and toxicity filters, licence and URL rules, source mixing, packing,
sharding and vector search. ``jobs`` applies them to the tables of an input folder.
"""
