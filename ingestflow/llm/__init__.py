"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (an id and a text column); ``queries``
applies them to the tables of one folder.
"""
