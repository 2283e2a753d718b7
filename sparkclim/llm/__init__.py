"""Operations for preparing language-model training text on Spark.

Near-duplicate and line deduplication, toxicity and language classification,
language-model scoring, secret scans, benchmark decontamination, byte-level
BPE, WARC archives and exact vector search. ``jobs`` holds one function of
``(spark, folder)`` per job; the other modules take DataFrames.
"""
