"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general DataFrame interface and a thin
query ``(spark, data_dir) -> DataFrame`` that applies it to the whole tables of
a folder.  Nothing else in the library imports this subpackage.
"""
