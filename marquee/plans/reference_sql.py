"""Reference SQL (DuckDB) for the composite queries of :mod:`marquee.plans.queries`.

Each constant states, over the raw input tables registered as views under
their own names, what the query of the same name returns.  They are plain
set-based statements (cross products included) meant for small test data;
the Spark jobs compute the same rows without materialising those products.
Dot products fold the element products left to right from 0.0, as the
Spark side does, so scores agree to the last bit.
"""

from __future__ import annotations

from marquee.functions.grammar import DETAIL_LINE
from marquee.operators.credits import FIRST_DIRECTOR_SQL, TOP_CAST_SQL
from marquee.sources.links_feed import IMPORT_LINKS_SQL, SCAN_LINKS_CSV_SQL
from marquee.sources.movies_feed import IMPORT_MOVIES_SQL, SCAN_CATALOG_SQL
from marquee.sources.ratings_feed import IMPORT_RATINGS_SQL


def dot(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(list_zip(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[])), "
            f"lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE)")


def norm(a: str) -> str:
    return f"sqrt({dot(a, a)})"


def nonzero(a: str) -> str:
    return f"NOT list_aggregate(list_transform({a}, lambda x: x = 0), 'bool_and')"


def with_ctes(body: str, **ctes: str) -> str:
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


ENRICHED = f"""
SELECT sl.line_id, sl.movie_id, sl.imdb_id, coalesce(sl.tmdb_id, '') AS tmdb_id,
       coalesce(fd.director, '') AS director,
       coalesce(tc.cast_names, CAST([] AS VARCHAR[])) AS cast_names
FROM ({SCAN_LINKS_CSV_SQL}) sl
LEFT JOIN ({FIRST_DIRECTOR_SQL}) fd ON fd.imdb_id = TRY_CAST(sl.imdb_id AS BIGINT)
LEFT JOIN ({TOP_CAST_SQL}) tc ON tc.imdb_id = TRY_CAST(sl.imdb_id AS BIGINT)
"""

DETAILS = f"""
WITH lines AS (
  SELECT line_id,
         concat_ws(',', coalesce(movie_id, ''), coalesce(imdb_id, ''), tmdb_id, director,
                   array_to_string(cast_names, '|')) AS line
  FROM ({ENRICHED})
)
SELECT line_id,
       TRY_CAST(regexp_extract(line, '{DETAIL_LINE}', 1) AS INTEGER) AS movie_id,
       TRY_CAST(regexp_extract(line, '{DETAIL_LINE}', 2) AS BIGINT) AS imdb_id,
       TRY_CAST(regexp_extract(line, '{DETAIL_LINE}', 3) AS BIGINT) AS tmdb_id,
       regexp_extract(line, '{DETAIL_LINE}', 4) AS director,
       string_split(regexp_extract(line, '{DETAIL_LINE}', 5), '|') AS cast_names
FROM lines
WHERE regexp_matches(line, '{DETAIL_LINE}')
"""

ENRICH_DETAILS_EXPORT_SQL = ENRICHED
IMPORT_DETAILS_SQL = DETAILS

INGEST_COUNTS_SQL = f"""
SELECT 'ratings' AS feed, count(*) AS n_rows FROM ({IMPORT_RATINGS_SQL})
UNION ALL SELECT 'movies', count(*) FROM ({IMPORT_MOVIES_SQL})
UNION ALL SELECT 'links', count(*) FROM ({IMPORT_LINKS_SQL})
UNION ALL SELECT 'details', count(*) FROM ({DETAILS})
"""

DIRECTOR_RATING_STATS_SQL = with_ctes("""
SELECT d.director, count(DISTINCT d.movie_id) AS n_movies, count(*) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM d JOIN ratings r USING (movie_id)
GROUP BY d.director
""", ratings=IMPORT_RATINGS_SQL,
    d=f"SELECT movie_id, arg_min(director, line_id) AS director FROM ({DETAILS}) GROUP BY movie_id")

MOVIE_BRIEF_SQL = with_ctes("""
SELECT ids.movie_id,
       coalesce(mf.name, 'unknown') AS title,
       coalesce(mf.genres[1:3], ['unknown']) AS genres,
       coalesce(st.r, 4.6) AS rating,
       coalesce(df.director, 'unknown') AS director,
       coalesce(df.cast_names, ['unknown']) AS cast_names
FROM ids
LEFT JOIN mf USING (movie_id) LEFT JOIN st USING (movie_id) LEFT JOIN df USING (movie_id)
""", ratings=IMPORT_RATINGS_SQL,
    ids="SELECT movie_id FROM als_item_factors UNION SELECT movie_id FROM svd_item_factors",
    mf=f"""SELECT movie_id, arg_min(name, line_id) AS name, arg_min(genres, line_id) AS genres
           FROM ({IMPORT_MOVIES_SQL}) GROUP BY movie_id""",
    df=f"""SELECT movie_id, arg_min(director, line_id) AS director,
                  arg_min(cast_names, line_id) AS cast_names
           FROM ({DETAILS}) GROUP BY movie_id""",
    st="SELECT movie_id, avg(rating) AS r FROM ratings GROUP BY movie_id")

CELLS = "SELECT user_id, movie_id, avg(rating) AS rating FROM ratings GROUP BY user_id, movie_id"
KEPT = """
SELECT c.* FROM cells c
WHERE movie_id IN (SELECT movie_id FROM cells GROUP BY movie_id HAVING count(*) >= 10)
  AND user_id IN (SELECT user_id FROM cells GROUP BY user_id HAVING count(*) >= 10)
"""

PRUNE_SPARSE_SQL = with_ctes("SELECT user_id, movie_id, rating FROM kept",
                             ratings=IMPORT_RATINGS_SQL, cells=CELLS, kept=KEPT)

MEAN_CENTER_SQL = with_ctes("""
SELECT k.user_id, k.movie_id, m.offset, k.rating - m.offset AS centered
FROM kept k JOIN (SELECT movie_id, avg(rating) AS offset FROM kept GROUP BY movie_id) m USING (movie_id)
""", ratings=IMPORT_RATINGS_SQL, cells=CELLS, kept=KEPT)

RATING_MATRIX_SQL = with_ctes("""
SELECT movie_id, user_id,
       CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS BIGINT) AS row_idx,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS col_idx,
       rating AS value
FROM cells
""", ratings=IMPORT_RATINGS_SQL, cells=CELLS)

UPSERT_LATEST_RATINGS_SQL = with_ctes("""
SELECT user_id, movie_id, arg_max(rating, (ts, line_id)) AS rating, max(ts) AS ts,
       arg_max(line_id, (ts, line_id)) AS line_id
FROM ratings GROUP BY user_id, movie_id
""", ratings=IMPORT_RATINGS_SQL)

NORMALIZE_FACTORS_SQL = f"""
SELECT movie_id, list_transform(CAST(features AS DOUBLE[]), lambda x: x * (1.0 / n)) AS features
FROM (SELECT movie_id, features, {norm('features')} AS n FROM svd_item_factors
      WHERE {nonzero('features')})
"""

PREDICTIONS = f"""
SELECT p.user_id, p.movie_id, {dot('u.features', 'i.features')} AS prediction
FROM (SELECT DISTINCT user_id, movie_id FROM ratings) p
JOIN als_user_factors u ON u.user_id = p.user_id
JOIN als_item_factors i ON i.movie_id = p.movie_id
"""

ALS_PREDICT_SQL = with_ctes("SELECT * FROM predictions",
                            ratings=IMPORT_RATINGS_SQL, predictions=PREDICTIONS)

ACTUAL_VS_PREDICTED_SQL = with_ctes("""
SELECT r.line_id, r.user_id, r.movie_id, r.rating, p.prediction
FROM ratings r JOIN predictions p USING (user_id, movie_id)
""", ratings=IMPORT_RATINGS_SQL, predictions=PREDICTIONS)

PREDICTION_MSE_SQL = with_ctes("""
SELECT count(*) AS n, avg(pow(r.rating - p.prediction, 2)) AS mse
FROM ratings r JOIN predictions p USING (user_id, movie_id)
""", ratings=IMPORT_RATINGS_SQL, predictions=PREDICTIONS)

RESOLVED = f"""
WITH movies AS ({IMPORT_MOVIES_SQL}),
hits AS (
  SELECT r.request_id, min(m.movie_id) AS movie_id
  FROM rating_requests r JOIN movies m ON starts_with(m.name, r.title_prefix)
  GROUP BY r.request_id
)
SELECT r.request_id, r.user_id, CAST(coalesce(h.movie_id, 1) AS INTEGER) AS movie_id
FROM rating_requests r LEFT JOIN hits h USING (request_id)
"""

ALS_PREDICT_ONE_SQL = f"""
SELECT q.request_id, q.user_id, q.movie_id, {dot('u.features', 'i.features')} AS prediction
FROM ({RESOLVED}) q
JOIN als_user_factors u ON u.user_id = q.user_id
JOIN als_item_factors i ON i.movie_id = q.movie_id
"""


def top(scored: str, key: str, item: str, n: int, extra: str = "") -> str:
    """Rank ``scored`` rows per ``key`` by score (ties: smaller ``item``) and keep ``n``."""
    return f"""
SELECT CAST({key} AS INTEGER) AS {key}, CAST(rank AS INTEGER) AS rank,
       CAST({item} AS INTEGER) AS {item}, score{extra}
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, {item}) AS rank
      FROM ({scored}))
WHERE rank <= {n}
"""


ALS_RECOMMEND_SQL = top(f"""
SELECT u.user_id, i.movie_id, {dot('u.features', 'i.features')} AS score
FROM als_user_factors u CROSS JOIN als_item_factors i
WHERE u.user_id IN (SELECT user_id FROM rating_requests)
""", "user_id", "movie_id", 10)

UNSEEN = with_ctes("""
SELECT u.user_id, c.movie_id
FROM (SELECT DISTINCT user_id FROM rating_requests) u
CROSS JOIN (SELECT DISTINCT movie_id FROM catalog) c
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id)
""", ratings=IMPORT_RATINGS_SQL, catalog=SCAN_CATALOG_SQL)

UNSEEN_CANDIDATES_SQL = UNSEEN

SUPPORTED_SCORES = f"""
SELECT p.user_id, p.movie_id, {dot('u.features', 'i.features')} AS score, s.n_ratings
FROM ({UNSEEN}) p
JOIN als_user_factors u ON u.user_id = p.user_id
JOIN als_item_factors i ON i.movie_id = p.movie_id
JOIN (SELECT movie_id, count(*) AS n_ratings FROM ({IMPORT_RATINGS_SQL}) GROUP BY movie_id) s
  ON s.movie_id = p.movie_id
WHERE s.n_ratings >= 20
"""

SCORES_WITH_SUPPORT_SQL = SUPPORTED_SCORES

ALS_RECOMMEND_POPULAR_UNSEEN_SQL = top(SUPPORTED_SCORES, "user_id", "movie_id", 20, ", n_ratings")

ALS_RECOMMEND_ALL_USERS_SQL = top(f"""
SELECT u.user_id, i.movie_id, {dot('u.features', 'i.features')} AS score
FROM als_user_factors u CROSS JOIN als_item_factors i
WHERE NOT EXISTS (SELECT 1 FROM ({IMPORT_RATINGS_SQL}) r
                  WHERE r.user_id = u.user_id AND r.movie_id = i.movie_id)
""", "user_id", "movie_id", 10)


def _svd_user_scores(unseen: bool, all_users: bool = False) -> str:
    users = ("SELECT user_id FROM svd_user_factors" if all_users else
             f"""SELECT DISTINCT user_id FROM rating_requests
                 WHERE user_id IN (SELECT user_id FROM ({IMPORT_RATINGS_SQL}))""")
    cond = (f"""AND NOT EXISTS (SELECT 1 FROM ({IMPORT_RATINGS_SQL}) r
                               WHERE r.user_id = u.user_id AND r.movie_id = i.movie_id)"""
            if unseen else "")
    return f"""
SELECT u.user_id, i.movie_id, i.offset + {dot('i.features', 'u.features')} AS score
FROM svd_user_factors u CROSS JOIN svd_item_factors i
WHERE u.user_id IN ({users}) {cond}
"""


SVD_RECOMMEND_SQL = top(_svd_user_scores(False), "user_id", "movie_id", 10)
SVD_RECOMMEND_UNSEEN_SQL = top(_svd_user_scores(True), "user_id", "movie_id", 10)
SVD_RECOMMEND_UNSEEN_ALL_USERS_SQL = top(_svd_user_scores(True, all_users=True),
                                         "user_id", "movie_id", 10)

SVD_AUDIENCE_SQL = top(f"""
SELECT i.movie_id, u.user_id, i.offset + {dot('i.features', 'u.features')} AS score
FROM svd_item_factors i CROSS JOIN svd_user_factors u
WHERE i.movie_id IN (SELECT movie_id FROM ({RESOLVED}))
  AND NOT EXISTS (SELECT 1 FROM ({IMPORT_RATINGS_SQL}) r
                  WHERE r.user_id = u.user_id AND r.movie_id = i.movie_id)
""", "movie_id", "user_id", 10)


def _similar(seed_filter: str) -> str:
    return f"""
SELECT a.movie_id AS seed_id, b.movie_id,
       {dot('a.features', 'b.features')} / ({norm('a.features')} * {norm('b.features')}) AS score
FROM svd_item_factors a CROSS JOIN svd_item_factors b
WHERE a.movie_id <> b.movie_id AND {nonzero('a.features')} AND {nonzero('b.features')}
  {seed_filter}
"""


SEEDS = f"""
SELECT DISTINCT movie_id FROM ({RESOLVED})
WHERE movie_id IN (SELECT movie_id FROM ({SCAN_CATALOG_SQL}))
"""

SVD_SIMILAR_SQL = top(_similar(f"AND a.movie_id IN ({SEEDS})"), "seed_id", "movie_id", 10)
SVD_SIMILAR_ALL_MOVIES_SQL = top(_similar(""), "seed_id", "movie_id", 10)


def _labelled(ranked: str, key: str) -> str:
    return f"""
SELECT x.{key}, x.rank, x.movie_id, t.title, f.first_rating
FROM ({ranked}) x
JOIN (SELECT movie_id, arg_min(rating, line_id) AS first_rating FROM ({IMPORT_RATINGS_SQL})
      GROUP BY movie_id) f USING (movie_id)
LEFT JOIN (SELECT movie_id, arg_min(title, line_id) AS title FROM ({SCAN_CATALOG_SQL})
           GROUP BY movie_id) t USING (movie_id)
"""


SVD_PICKS_REPORT_SQL = _labelled(SVD_RECOMMEND_SQL, "user_id")
SVD_UNSEEN_REPORT_SQL = _labelled(SVD_RECOMMEND_UNSEEN_SQL, "user_id")
SVD_SIMILAR_REPORT_SQL = _labelled(
    top(_similar(f"""AND a.movie_id IN ({SEEDS})
                     AND a.movie_id IN (SELECT movie_id FROM ({IMPORT_RATINGS_SQL}))"""),
        "seed_id", "movie_id", 10), "seed_id")

_BRIEFS = f"""
SELECT ids.movie_id,
       coalesce(mf.name, 'unknown') AS title,
       coalesce(mf.genres[1:3], ['unknown']) AS genres,
       coalesce(st.r, 4.6) AS rating,
       coalesce(df.director, 'unknown') AS director,
       coalesce(df.cast_names, ['unknown']) AS cast_names
FROM (SELECT movie_id FROM als_item_factors UNION SELECT movie_id FROM svd_item_factors) ids
LEFT JOIN (SELECT movie_id, arg_min(name, line_id) AS name, arg_min(genres, line_id) AS genres
           FROM ({IMPORT_MOVIES_SQL}) GROUP BY movie_id) mf USING (movie_id)
LEFT JOIN (SELECT movie_id, avg(rating) AS r FROM ({IMPORT_RATINGS_SQL}) GROUP BY movie_id) st
  USING (movie_id)
LEFT JOIN (SELECT movie_id, arg_min(director, line_id) AS director,
                  arg_min(cast_names, line_id) AS cast_names
           FROM ({DETAILS}) GROUP BY movie_id) df USING (movie_id)
"""


def _five(ranked: str, key: str, list_no: int) -> str:
    return f"""
SELECT {key} AS k, {list_no} AS list_no, movie_id,
       row_number() OVER (PARTITION BY {key} ORDER BY rank) AS position
FROM ({ranked}) x JOIN briefs b USING (movie_id)
WHERE b.title <> 'unknown'
"""


RECOMMEND_ALL_SQL = with_ctes("""
SELECT q.request_id, CAST(l.list_no AS INTEGER) AS list_no, CAST(l.position AS INTEGER) AS position,
       b.movie_id, b.title, b.genres, b.rating, b.director, b.cast_names
FROM (
  SELECT r.request_id, u.* FROM rating_requests r JOIN lists_by_user u ON u.k = r.user_id
  UNION ALL
  SELECT r.request_id, s.* FROM resolved r JOIN lists_by_seed s ON s.k = r.movie_id
) l
JOIN (SELECT request_id FROM rating_requests) q USING (request_id)
JOIN briefs b ON b.movie_id = l.movie_id
WHERE l.position <= 5
""", briefs=_BRIEFS, resolved=RESOLVED,
    lists_by_user=(_five(SVD_RECOMMEND_UNSEEN_SQL, "user_id", 0) + " UNION ALL "
                   + _five(ALS_RECOMMEND_SQL, "user_id", 2)),
    lists_by_seed=_five(SVD_SIMILAR_SQL, "seed_id", 1))

MONTHLY_RATING_COUNTS_SQL = with_ctes("""
SELECT strftime(make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
""", ratings=IMPORT_RATINGS_SQL)
