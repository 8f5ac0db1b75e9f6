"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that applies it to a whole
table (``spark, source_dir`` in, DataFrame out).  Words are runs of characters other than the space
and the control characters 9 to 13; "lower-case" always means the ASCII letters A to Z only.
"""
