"""Spark jobs that prepare text corpora for training language models.

One module holds one operator; ``queries`` applies the operators to the tables of a
folder. Every operator takes and returns DataFrames.
"""
