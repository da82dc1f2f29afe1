"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and, below it, a
query of ``(spark, data_dir)`` that applies it to a whole table.
"""
