"""Operators for preparing language-model training data on Spark.

Each module holds one operator as functions on DataFrames; ``queries`` runs
them on a folder of tables.
"""
