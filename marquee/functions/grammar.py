"""Line grammars of the four CSV feeds.

Each pattern is anchored at the start of the line only, so text after the
last field is ignored.  ``(?s)`` lets ``.`` match every character of a line
(a trailing carriage return included), and ``[0-9]`` keeps digits ASCII.
The same patterns serve Spark (Java regex) and DuckDB (RE2).
"""

# Ratings: user id, movie id, a one-digit-dot-one-digit rating, epoch seconds.
RATING_LINE = r"^([0-9]+),([0-9]+),([0-9]\.[0-9]),([0-9]+)"

# Movies: id, optional quote, the name (longest fit), '(' year ')',
# optional space, optional quote, comma, the genres.
MOVIE_LINE = r'(?s)^([0-9]+),"?(.+)\(([0-9]+)\) ?"?,(.+)'

# Links: movie id, IMDb id, optional TMDb id.
LINK_LINE = r"^([0-9]+),([0-9]+),([0-9]+)?"

# Details (written by the credit enrichment): three ids, the director
# (longest fit) and the pipe-joined cast.
DETAIL_LINE = r"(?s)^([0-9]+),([0-9]+),([0-9]+),(.+),(.+)"

# Fields of the positional ratings reader.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# The positional ratings reader in one pattern: three comma-separated fields,
# each trimmed of white space (user and movie signed integers, a decimal
# rating), then a comma or the end of the line.
RATING_TRIPLE = (r"^\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*,"
                 r"\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*(?:,|\z)")

# Separator of genre and cast lists.  ``split`` takes a regex, so the pipe is
# written as a one-character class.
PIPE = "[|]"

# White space trimmed around positional fields.
EDGE_SPACE = r"^\s+|\s+$"
