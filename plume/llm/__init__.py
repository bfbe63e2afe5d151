"""Operators for preparing text corpora: language, duplicates, privacy,
quality, scoring, search, tokens and packing. Each takes and returns
DataFrames; ``plume.llm.jobs`` applies them to a folder of tables."""
