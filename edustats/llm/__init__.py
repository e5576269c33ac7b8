"""Operators for preparing large text corpora for language-model training.

Each module holds one operator. Operators take and return DataFrames; the
functions named after a job take ``(spark, folder)``, read its tables and
return one digest row per document, page or vector.
"""
