"""Operators that prepare training text at scale.

Each module holds one operator: a function of DataFrames with documented inputs, parameters
and results, and a named query ``(spark, root)`` that applies it to a whole stored table.
``words`` holds the shared numpy routines that split and hash the words of many texts at once.
"""
