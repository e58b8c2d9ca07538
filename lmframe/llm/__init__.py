"""Preparation of large text corpora for training language models.

One module per operator: near, exact and passage-level deduplication, benchmark
decontamination, web archives, token files, licence detection, byte-pair
encoding, quality scoring and removal of personal data.  Operators take and
return DataFrames; functions that take ``(spark, folder)`` apply one operator to
the tables of a folder.
"""
