"""Input tables, feed parsers and sinks."""

from marquee.sources.details_feed import (details_lines, export_details_csv, import_details,
                                          read_details_lines)
from marquee.sources.links_feed import import_links, scan_links_csv
from marquee.sources.movies_feed import first_in_file_order, import_movies, scan_catalog
from marquee.sources.ratings_feed import import_ratings, import_ratings_rejects, scan_rating_triples
from marquee.sources.sinks import read_table, register_views, save_and_count, write_table
from marquee.sources.tables import FEED_TABLES, Feeds, read_feed

__all__ = [
    "FEED_TABLES", "Feeds", "details_lines", "export_details_csv", "first_in_file_order",
    "import_details", "import_links", "import_movies", "import_ratings", "import_ratings_rejects",
    "read_details_lines", "read_feed", "read_table", "register_views", "save_and_count",
    "scan_catalog", "scan_links_csv", "scan_rating_triples", "write_table",
]
