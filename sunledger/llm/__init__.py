"""Operators that turn raw text into training data for language models.

Each module holds one operator as plain functions over DataFrames; :mod:`sunledger.llm.jobs`
applies them to the tables of a data folder. Nothing else in the library imports this package.
"""
