"""Preparing text corpora for language-model training, on Spark.

Every operator takes and returns DataFrames and leaves columns that it does
not know alone; ``jobs`` applies each of them to a folder of tables.
"""
