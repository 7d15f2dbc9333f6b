r"""DuckDB statements of what the cleaning jobs return, over the landed table
registered as the view ``landed_reviews``. Tests compare each job with them.

Patterns are written for DuckDB's regular expressions: a decimal number, a
yyyy-MM-dd date, characters above U+007F, and a word (a run of characters
other than Python's white space).
"""

# Landed columns parsed the way cleaning parses them; no rows dropped.
PARSED_REVIEWS = r"""
SELECT marketplace, product_title, product_category,
  CASE WHEN regexp_full_match(trim(star_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(star_rating) AS DOUBLE) END AS star_rating,
  CASE WHEN regexp_full_match(trim(helpful_votes), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(helpful_votes) AS INTEGER) END AS helpful_votes,
  CASE WHEN regexp_full_match(trim(total_votes), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(total_votes) AS INTEGER) END AS total_votes,
  verified_purchase,
  regexp_replace(NULLIF(review_headline, ''), '[^\x00-\x7F]', '', 'g') AS review_headline,
  regexp_replace(NULLIF(review_body, ''), '[^\x00-\x7F]', '', 'g') AS review_body,
  CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(review_date AS DATE) END AS review_date,
  source_file
FROM landed_reviews
"""

# The cleaned table: parsed, rows without rating or body dropped, copies within a file removed.
CLEANED_REVIEWS = f"""
SELECT DISTINCT * FROM ({PARSED_REVIEWS}) p
WHERE star_rating IS NOT NULL AND review_body IS NOT NULL
"""

# Word count of a text column, null counting 0.
WORD = r"[^\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def words(column: str) -> str:
    return f"CAST(coalesce(len(regexp_extract_all({column}, '{WORD}')), 0) AS INTEGER)"


CLEAN_LANDED_REVIEWS = CLEANED_REVIEWS

CLEAN_LISTED_REVIEWS = f"""
SELECT * FROM ({CLEANED_REVIEWS}) c WHERE source_file IN (SELECT file_name FROM file_manifest)
"""

DEDUPE_ACROSS_FILES = f"""
SELECT DISTINCT marketplace, product_title, product_category, star_rating, helpful_votes,
  total_votes, verified_purchase, review_headline, review_body, review_date
FROM ({PARSED_REVIEWS}) p
WHERE star_rating IS NOT NULL AND review_body IS NOT NULL
"""

DEDUPE_AUDIT = f"""
WITH p AS ({PARSED_REVIEWS}),
l AS (
  SELECT source_file, count(*) AS landed_rows,
         count(*) FILTER (WHERE star_rating IS NOT NULL AND review_body IS NOT NULL) AS parsed_rows
  FROM p GROUP BY source_file
),
c AS (SELECT source_file, count(*) AS cleaned_rows FROM ({CLEANED_REVIEWS}) x GROUP BY source_file)
SELECT l.source_file, l.landed_rows, l.parsed_rows, coalesce(c.cleaned_rows, 0) AS cleaned_rows,
       l.landed_rows - l.parsed_rows AS dropped_missing,
       l.parsed_rows - coalesce(c.cleaned_rows, 0) AS dropped_duplicates
FROM l LEFT JOIN c USING (source_file)
"""

NON_ASCII_SHARE_BY_FILE = r"""
WITH f AS (
  SELECT source_file,
    coalesce(regexp_matches(review_headline, '[^\x00-\x7F]'), false) AS h,
    coalesce(regexp_matches(review_body, '[^\x00-\x7F]'), false) AS b,
    coalesce(length(review_body) > 0 AND regexp_replace(review_body, '[^\x00-\x7F]', '', 'g') = '', false) AS e
  FROM landed_reviews
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE h) AS non_ascii_headlines,
  count(*) FILTER (WHERE b) AS non_ascii_bodies, count(*) FILTER (WHERE e) AS emptied_bodies,
  (count(*) FILTER (WHERE h OR b))::DOUBLE / count(*) AS non_ascii_share
FROM f GROUP BY source_file
"""

QUARANTINE_INVALID_REVIEWS = f"""
WITH r AS (
  SELECT source_file, review_id, landed_at,
    NOT coalesce(CASE WHEN regexp_full_match(trim(star_rating), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(star_rating) AS DOUBLE) END BETWEEN 1 AND 5, false) AS bad_rating,
    (CASE WHEN regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          THEN TRY_CAST(review_date AS DATE) END) IS NULL AS bad_date,
    coalesce(regexp_full_match(helpful_votes, '[0-9]+'), false) AS hv_ok,
    coalesce(regexp_full_match(total_votes, '[0-9]+'), false) AS tv_ok,
    helpful_votes, total_votes,
    NOT (coalesce(vine IN ('Y', 'N'), false) AND coalesce(verified_purchase IN ('Y', 'N'), false)) AS bad_flag,
    NOT coalesce(regexp_matches(review_body, '{WORD}'), false) AS bad_body
  FROM landed_reviews
), c AS (
  SELECT source_file, review_id, landed_at, list_filter([
    CASE WHEN bad_rating THEN 'rating' END,
    CASE WHEN bad_date THEN 'date' END,
    CASE WHEN NOT (hv_ok AND tv_ok) THEN 'votes' END,
    CASE WHEN hv_ok AND tv_ok AND CAST(helpful_votes AS HUGEINT) > CAST(total_votes AS HUGEINT) THEN 'helpful_gt_total' END,
    CASE WHEN bad_flag THEN 'flag' END,
    CASE WHEN bad_body THEN 'body' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT * FROM c WHERE len(reasons) > 0
"""
