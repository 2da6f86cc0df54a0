"""Operators that turn raw crawls and documents into training data for language models.

Each module holds one operator with its own general interface and a job of
``(spark, tables_dir)`` that applies it to a whole table.  Nothing else in the library
imports this subpackage.
"""
