"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; :mod:`vigil.llm.queries` applies them to the tables of a data set.
"""
