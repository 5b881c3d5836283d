"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface, and a ``*_from_tables`` function
``(spark, tables_dir)`` that applies it to a whole table of a data folder.  Nothing else in
the package imports this subpackage.
"""
