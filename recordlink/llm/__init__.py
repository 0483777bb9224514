"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames, and a
``*_job(spark, root)`` function that applies it to the tables of a folder.
Nothing outside this package imports it.
"""
