"""Preparing text for language-model training: scoring, sharding, search, counting,
deduplication, cleaning, packing and encoding of documents.

Every operator takes DataFrames and returns a DataFrame; it reads only the columns it
names, so further columns never clash with its own. The functions named after a job
take ``(spark, data folder)`` and apply the operator to a whole stored table.
"""
