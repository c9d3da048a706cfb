"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (any DataFrame, any
column names) and one job ``job(spark, data_dir) -> DataFrame`` that applies
it to a whole stored table.  Nothing else in the library imports this package.
"""
