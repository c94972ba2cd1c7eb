"""Preparing text corpora for language-model training: quality scoring,
near-duplicate and repeated-passage removal, benchmark decontamination,
personal data and secret scans, page extraction, language identification,
document sketches and sequence packing.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to the
tables of a folder."""
