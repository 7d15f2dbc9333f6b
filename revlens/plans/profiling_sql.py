"""DuckDB statements of what the profiling jobs return, over ``landed_reviews``."""

from .cleaning_sql import words

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


# The fourteen review columns after the profile's coercion.
COERCED = f"""
SELECT marketplace, customer_id, review_id, product_id, product_title, product_category,
  {_number('star_rating')} AS star_rating, {_number('helpful_votes')} AS helpful_votes,
  {_number('total_votes')} AS total_votes,
  CASE WHEN vine = 'Y' THEN 1 WHEN vine = 'N' THEN 0 END AS vine,
  CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END AS verified_purchase,
  review_headline, review_body,
  CASE WHEN regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(review_date AS DATE) END AS review_date,
  source_file,
  {words('review_headline')} AS review_headline_word_count,
  {words('review_body')} AS review_body_word_count
FROM landed_reviews
"""

_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_title", "product_category",
    "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase", "review_headline",
    "review_body", "review_date",
]
_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _COLUMNS)


def _profile(by: str) -> str:
    group = f"GROUP BY {by}" if by else ""
    lead = f"{by}, " if by else ""
    return f"""
SELECT {lead}count(*) AS rows,
  count(DISTINCT customer_id) + max(CAST(customer_id IS NULL AS INTEGER)) AS distinct_customers,
  count(DISTINCT product_id) + max(CAST(product_id IS NULL AS INTEGER)) AS distinct_products,
  count(*) - count(DISTINCT review_id) - max(CAST(review_id IS NULL AS INTEGER)) AS duplicate_review_ids,
  CAST(sum({_NULL_CELLS}) AS BIGINT) AS null_cells,
  min(review_date) AS min_review_date, max(review_date) AS max_review_date
FROM ({COERCED}) c {group}
"""


PROFILE_LANDED_FILES = _profile("source_file")
PROFILE_ALL_FILES = _profile("")

PROFILE_NULL_COLUMNS = f"""
WITH c AS ({COERCED}),
u AS (
  {" UNION ALL ".join(f"SELECT source_file, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM c GROUP BY source_file" for c in _COLUMNS)}
)
SELECT * FROM u WHERE null_count > 0
"""

_MEASURES = [
    "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
    "review_headline_word_count", "review_body_word_count",
]

PROFILE_NUMERIC_COLUMNS = f"""
WITH c AS ({COERCED})
{" UNION ALL ".join(
    f"SELECT source_file, '{m}' AS measure, round_even(min({m})::DOUBLE, 3) AS min_value, "
    f"round_even(max({m})::DOUBLE, 3) AS max_value, round_even(avg({m})::DOUBLE, 3) AS mean_value, "
    f"round_even(stddev_samp({m})::DOUBLE, 3) AS stddev_value FROM c GROUP BY source_file"
    for m in _MEASURES)}
"""

DUPLICATE_REVIEW_IDS = """
WITH v AS (SELECT DISTINCT * FROM landed_reviews WHERE review_id IS NOT NULL),
s AS (
  SELECT review_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM landed_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
)
SELECT s.review_id, s.row_count, s.file_count, d.distinct_versions, s.first_landed_at, s.last_landed_at
FROM s JOIN (SELECT review_id, count(*) AS distinct_versions FROM v GROUP BY review_id) d USING (review_id)
"""

TOP_REVIEWERS = """
WITH c AS (
  SELECT customer_id, count(DISTINCT review_id) AS reviews, count(DISTINCT product_id) AS products
  FROM landed_reviews WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, customer_id) AS INTEGER) AS rank, customer_id, reviews, products
FROM c QUALIFY rank <= 20
"""

TOP_PRODUCTS_BY_REVIEWS = """
WITH c AS (
  SELECT product_id, count(DISTINCT review_id) AS reviews
  FROM landed_reviews WHERE product_id IS NOT NULL GROUP BY product_id
), t AS (
  SELECT product_id, product_title, count(*) AS n FROM landed_reviews
  WHERE product_id IS NOT NULL AND product_title IS NOT NULL GROUP BY ALL
), best AS (
  SELECT product_id, product_title FROM t
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, product_title) = 1
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY reviews DESC, product_id) AS INTEGER) AS rank, product_id, reviews
  FROM c QUALIFY rank <= 20
)
SELECT top.rank, top.product_id, top.reviews, best.product_title FROM top LEFT JOIN best USING (product_id)
"""

# One current row per review id: latest landed_at, then smallest source_file,
# then smallest other columns with nulls first.
LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS versions,
    row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file ASC NULLS FIRST,
      marketplace NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, product_title NULLS FIRST,
      product_category NULLS FIRST, star_rating NULLS FIRST, helpful_votes NULLS FIRST, total_votes NULLS FIRST,
      vine NULLS FIRST, verified_purchase NULLS FIRST, review_headline NULLS FIRST, review_body NULLS FIRST,
      review_date NULLS FIRST) AS rn
  FROM landed_reviews WHERE review_id IS NOT NULL
) WHERE rn = 1
"""

LATEST_REVIEW_VERSIONS = f"""
SELECT review_id, marketplace, customer_id, product_id, product_title, product_category, star_rating,
  helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date,
  source_file, landed_at, versions
FROM ({LATEST}) x
"""

PRODUCT_RATING_SUMMARY = f"""
WITH c AS (
  SELECT product_id, {_number('star_rating')} AS r,
    CASE WHEN regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(review_date AS DATE) END AS d
  FROM ({LATEST}) x WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS reviews, count(*) FILTER (WHERE r BETWEEN 1 AND 5) AS rated,
  avg(r) FILTER (WHERE r BETWEEN 1 AND 5) AS avg_rating,
  avg(CASE WHEN r > 3 THEN 1.0 ELSE 0.0 END) FILTER (WHERE r BETWEEN 1 AND 5) AS positive_share,
  min(d) AS first_review_date, max(d) AS last_review_date
FROM c GROUP BY product_id
"""

VINE_REVIEW_SUMMARY = f"""
WITH c AS (
  SELECT CASE WHEN vine = 'Y' THEN 1 WHEN vine = 'N' THEN 0 END AS vine_flag, {_number('star_rating')} AS r
  FROM ({LATEST}) x
)
SELECT vine_flag, count(*) AS reviews, count(r) AS rated, avg(r) AS avg_rating,
  avg(CASE WHEN r > 3 THEN 1.0 ELSE 0.0 END) FILTER (WHERE r IS NOT NULL) AS positive_share
FROM c GROUP BY vine_flag
"""
