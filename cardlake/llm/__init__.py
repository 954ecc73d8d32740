"""Preparing text corpora for language-model training on Spark.

Every operator takes and returns DataFrames.  Text is processed whole, in Arrow
batches inside tasks; Spark partitions, shuffles and stores everything that
grows with the corpus.
"""
