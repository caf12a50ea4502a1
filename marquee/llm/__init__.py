"""Operators for preparing language-model training data with Spark.

Each module holds one job over whole tables: screening (toxicity, quality),
near-duplicate grouping, benchmark decontamination, tokenisation and token
counts, chat formatting, nearest-neighbour search, licence scans and archive
audits.  Nothing outside this subpackage imports it.
"""
