"""Preparing text for language-model training: filters, near-duplicates, packing and token files.

Every operator takes and returns DataFrames. Each reads only the columns it
names, so further columns of any name may be present. Queries over a folder of
tables are in :mod:`readerscope.llm.queries`.
"""
