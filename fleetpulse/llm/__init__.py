"""Operators for preparing text corpora: filtering, deduplication, tokenising and labelling.

Each module holds one operator as functions over DataFrames of documents. `queries` applies
them to a folder of tables. Operators read only the id and text columns they are told to, so
tables may carry any other columns.
"""
