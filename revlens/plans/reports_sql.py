"""DuckDB statements of what the report jobs return, over ``landed_reviews``."""

from .cleaning_sql import CLEANED_REVIEWS, words

AVG_WORDS_BY_RATING = f"""
SELECT star_rating, count(*) AS reviews, avg({words('review_body')}) AS avg_body_words
FROM ({CLEANED_REVIEWS}) c GROUP BY star_rating ORDER BY star_rating
"""

WORD_COUNT_DISTRIBUTION = f"""
SELECT star_rating, {words('review_body')} AS body_words, count(*) AS reviews
FROM ({CLEANED_REVIEWS}) c GROUP BY ALL
"""

RATING_DISTRIBUTION_BY_FILE = f"""
WITH g AS (SELECT source_file, star_rating, count(*) AS reviews FROM ({CLEANED_REVIEWS}) c GROUP BY ALL)
SELECT source_file, star_rating, reviews,
       reviews::DOUBLE / sum(reviews) OVER (PARTITION BY source_file) AS share_of_file
FROM g
"""

HELPFULNESS_BY_RATING = f"""
WITH c AS (
  SELECT *, helpful_votes IS NOT NULL AND total_votes IS NOT NULL AND total_votes > 0 AS voted
  FROM ({CLEANED_REVIEWS}) x
)
SELECT star_rating, count(*) AS reviews, count(*) FILTER (WHERE voted) AS voted_reviews,
  CAST(coalesce(sum(helpful_votes) FILTER (WHERE voted), 0) AS BIGINT) AS helpful_votes,
  CAST(coalesce(sum(total_votes) FILTER (WHERE voted), 0) AS BIGINT) AS total_votes,
  CASE WHEN coalesce(sum(total_votes) FILTER (WHERE voted), 0) = 0 THEN NULL
       ELSE sum(helpful_votes) FILTER (WHERE voted)::DOUBLE / sum(total_votes) FILTER (WHERE voted) END AS helpful_ratio
FROM c GROUP BY star_rating
"""

VERIFIED_SHARE_BY_RATING = f"""
SELECT star_rating, count(*) AS reviews,
  count(*) FILTER (WHERE verified_purchase = 'Y') AS verified,
  (count(*) FILTER (WHERE verified_purchase = 'Y'))::DOUBLE / count(*) AS verified_share
FROM ({CLEANED_REVIEWS}) c GROUP BY star_rating
"""

CATEGORY_LABEL_BALANCE = f"""
SELECT product_category, count(*) AS reviews, count(*) FILTER (WHERE star_rating > 3) AS positives,
  (count(*) FILTER (WHERE star_rating > 3))::DOUBLE / count(*) AS positive_share
FROM ({CLEANED_REVIEWS}) c GROUP BY product_category
"""

MONTHLY_REVIEW_VOLUME = f"""
SELECT product_category, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
  avg(star_rating) AS avg_rating, avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM ({CLEANED_REVIEWS}) c WHERE review_date IS NOT NULL GROUP BY ALL
"""

REVIEW_LENGTH_BY_CATEGORY = f"""
SELECT product_category, count(*) AS reviews, min({words('review_body')}) AS min_body_words,
  max({words('review_body')}) AS max_body_words, avg({words('review_body')}) AS avg_body_words
FROM ({CLEANED_REVIEWS}) c GROUP BY product_category
"""

LEXICON_COVERAGE_BY_FILE = f"""
WITH lex AS (SELECT list(term) FILTER (WHERE kind = 'polar') AS pt FROM sentiment_lexicon),
h AS (
  SELECT source_file, len(list_filter(regexp_extract_all(lower(review_body), '[a-z]+(?:''[a-z]+)?|[.!?,;]'),
                                      lambda x: list_position(pt, x) IS NOT NULL)) AS hits
  FROM ({CLEANED_REVIEWS}) c, lex
)
SELECT source_file, count(*) AS reviews, count(*) FILTER (WHERE hits > 0) AS covered_reviews,
  avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS coverage_share, avg(hits) AS mean_polar_terms
FROM h GROUP BY source_file
"""

VERIFIED_RATING_GAP_BY_CATEGORY = f"""
WITH c AS (SELECT *, coalesce(verified_purchase = 'Y', false) AS v FROM ({CLEANED_REVIEWS}) x)
SELECT product_category, count(*) FILTER (WHERE v) AS verified_reviews, count(*) FILTER (WHERE NOT v) AS unverified_reviews,
  avg(star_rating) FILTER (WHERE v) AS verified_avg_rating, avg(star_rating) FILTER (WHERE NOT v) AS unverified_avg_rating,
  avg(CAST(star_rating > 3 AS INT)) FILTER (WHERE v) AS verified_positive_share,
  avg(CAST(star_rating > 3 AS INT)) FILTER (WHERE NOT v) AS unverified_positive_share,
  avg(star_rating) FILTER (WHERE v) - avg(star_rating) FILTER (WHERE NOT v) AS rating_gap
FROM c GROUP BY product_category
"""
