"""DuckDB statements of what the streaming jobs return once all input has arrived."""

from .cleaning_sql import CLEANED_REVIEWS

STREAM_CLEAN_LANDED_REVIEWS = CLEANED_REVIEWS

STREAM_RATING_COUNTS_BY_FILE = r"""
SELECT source_file,
  CASE WHEN regexp_full_match(trim(star_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(star_rating) AS DOUBLE) END AS rating,
  count(*) AS reviews, max(landed_at) AS last_landed_at
FROM landed_reviews GROUP BY ALL
"""

STREAM_LATE_REVIEW_FLAGS = """
WITH r AS (
  SELECT source_file, review_id, landed_at,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(review_date AS DATE) END AS d
  FROM landed_reviews
), per AS (SELECT landed_at, max(d) AS m FROM r GROUP BY landed_at),
seen AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per
)
SELECT r.source_file, r.review_id, r.d AS review_date, r.landed_at, CAST(datediff('day', r.d, s.seen) AS INTEGER) AS lag_days
FROM r JOIN seen s USING (landed_at)
WHERE r.d IS NOT NULL AND s.seen IS NOT NULL AND datediff('day', r.d, s.seen) > 30
"""
