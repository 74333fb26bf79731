"""Operators and jobs that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; :mod:`tripflow.llm.jobs` applies
them to a folder of Parquet tables. Texts are processed whole, a null text
counts as an empty one, and extra input columns are never touched.
"""
