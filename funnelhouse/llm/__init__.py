"""Operators that turn a text corpus into training data for language models.

Operators read the columns `doc_id`, `text`, `lang` and `source` as needed. Extra columns do not
affect the result and are either passed through or dropped. An output column overwrites an input
column of the same name.
"""
