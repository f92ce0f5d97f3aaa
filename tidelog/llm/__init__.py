"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and a
``*_job`` function ``(spark, tables_dir)`` that applies it to a whole table
with production parameters.
"""
