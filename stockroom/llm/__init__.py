"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, token files.

Operators take and return DataFrames and read whole texts; ``jobs`` applies each
one to the tables of an export folder. Where Python runs, it runs inside tasks on
Arrow batches and holds one bounded slice of a partition at a time.
"""
