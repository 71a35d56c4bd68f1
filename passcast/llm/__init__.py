"""Preparing text corpora for language-model training, as Spark jobs.

Operators take a DataFrame of documents and return each input row in the
struct column ``document`` beside their own columns, so that extra input
columns never clash with results.  ``select("document.*")`` gives the row back.
"""
