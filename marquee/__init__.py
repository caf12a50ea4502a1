"""Recommendation analytics on movie-rating feeds, built on Spark DataFrames.

The package parses raw rating, catalog, link and credit feeds into typed
tables, profiles the ratings, trains and evaluates ALS and truncated-SVD
factor models, and answers whole tables of recommendation requests with
ranked, described movies.

Layout:

* ``marquee.sources``   - feed tables, line parsers, table and model sinks
* ``marquee.functions`` - column expressions (vector maths, ranking, grammars)
* ``marquee.operators`` - DataFrame -> DataFrame building blocks
* ``marquee.plans``     - composite jobs and one function per named query
* ``marquee.streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
