"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator over a table of documents (or web pages); `queries`
applies them to the stored tables. Every operator takes DataFrames and returns
DataFrames, treats a null text as empty and keeps one result per input row.
"""
