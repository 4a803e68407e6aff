"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames, and next to it
the job of ``(spark, data_dir)`` that applies it to the stored tables.
"""
