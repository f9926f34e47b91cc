"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to the stored
tables.  Words are runs of characters other than ASCII white space.
"""
