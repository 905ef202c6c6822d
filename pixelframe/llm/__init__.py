"""Jobs that prepare text corpora for training language models.

Cleaning, deduplication, decontamination, privacy, web extraction, archives and mixing, each
as an operator on DataFrames; ``jobs`` applies them to the stored tables.
"""
