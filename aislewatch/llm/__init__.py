"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Operators that annotate rows preserve
the input columns and overwrite any that share a name with an output column; other operators ignore extra columns.
``jobs`` applies each operator to a directory of tables.
"""
