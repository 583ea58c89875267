"""Preparing text for language-model training: search, licence scans, source
mixing, URL filters, language identification, token counts, fingerprints,
packing, line deduplication, near-duplicate removal, similarity joins,
repetitions and hard negatives.

Each module holds one operator.  Operators take DataFrames and return
DataFrames; the function named ``query`` in a module applies its operator to
the table it is meant for, read from a folder of Parquet tables.
"""
