"""Import jobs: parse a feed, save the table, publish it to SQL, report its size.

Each job writes below a folder chosen by the caller and returns the saved
table (read back from its files) with the number of accepted rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.credits import enrich_details
from marquee.sources.details_feed import details_lines, export_details_csv, import_details
from marquee.sources.links_feed import import_links, scan_links_csv
from marquee.sources.movies_feed import import_movies
from marquee.sources.ratings_feed import import_ratings, import_ratings_rejects
from marquee.sources.sinks import save_and_count


LOG = logging.getLogger("marquee.ingest")


@dataclass
class Imported:
    table: DataFrame
    n_rows: int
    path: str

    def report(self, feed: str) -> "Imported":
        LOG.info("%s: %d rows accepted, saved to %s", feed, self.n_rows, self.path)
        return self


def run_import_ratings(rating_lines: DataFrame, folder: str, view: str = "ratings") -> Imported:
    """Parse the ratings feed, save ``ratings``, publish the view and count it."""
    path = f"{folder}/ratings"
    table, n = save_and_count(import_ratings(rating_lines), path, view=view)
    return Imported(table, n, path).report("ratings")


def run_quarantine_ratings(rating_lines: DataFrame, folder: str) -> Imported:
    """Save the rejected ratings lines to a quarantine table."""
    path = f"{folder}/ratings_rejects"
    table, n = save_and_count(import_ratings_rejects(rating_lines), path)
    return Imported(table, n, path).report("ratings quarantine")


def run_import_movies(movie_lines: DataFrame, folder: str, view: str = "movies") -> Imported:
    path = f"{folder}/movies"
    table, n = save_and_count(import_movies(movie_lines), path, view=view)
    return Imported(table, n, path).report("movies")


def run_import_links(link_lines: DataFrame, folder: str, view: str = "links") -> Imported:
    path = f"{folder}/links"
    table, n = save_and_count(import_links(link_lines), path, view=view)
    return Imported(table, n, path).report("links")


def run_enrich_details(link_lines: DataFrame, credits: DataFrame, folder: str) -> Imported:
    """Enrich every link row with credits, save it, and export the details CSV file."""
    enriched = enrich_details(scan_links_csv(link_lines), credits)
    path = f"{folder}/enriched_links"
    table, n = save_and_count(enriched, path)
    export_details_csv(table, f"{folder}/details_csv")
    return Imported(table, n, path).report("enriched links")


def run_import_details(enriched: DataFrame, folder: str, view: str = "detail") -> Imported:
    """Parse the details lines built from the enrichment, save and publish them."""
    path = f"{folder}/details"
    table, n = save_and_count(import_details(details_lines(enriched)), path, view=view)
    return Imported(table, n, path).report("details")


def ingest_counts(ratings: DataFrame, movies: DataFrame, links: DataFrame,
                  details: DataFrame) -> DataFrame:
    """``(feed, n_rows)``: accepted rows per importer, one aggregation per feed."""
    def count(df: DataFrame, feed: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(feed).alias("feed"), "n_rows")

    return (count(ratings, "ratings").unionByName(count(movies, "movies"))
            .unionByName(count(links, "links")).unionByName(count(details, "details")))


__all__ = ["Imported", "ingest_counts", "run_enrich_details", "run_import_details",
           "run_import_links", "run_import_movies", "run_import_ratings",
           "run_quarantine_ratings"]
