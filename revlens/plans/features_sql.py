r"""DuckDB statements of what the feature jobs return, over ``landed_reviews``.

The row key is the MD5 of the ten cleaned values as text (nulls written
<null>) joined by U+001F; keyed draws read the first eight hex digits of
MD5('<salt>:' || row_key) as a fraction of 2^32.
"""

from .cleaning_sql import CLEANED_REVIEWS, PARSED_REVIEWS, words
from .profiling_sql import LATEST

_COLS = [
    "marketplace", "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "verified_purchase", "review_headline", "review_body", "review_date",
]
ROW_KEY = "md5(concat_ws(chr(31), " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in _COLS) + "))"
KEYED = f"SELECT *, {ROW_KEY} AS row_key FROM ({CLEANED_REVIEWS}) c"


def _u(salt: str) -> str:
    return f"(CAST(('0x' || substr(md5('{salt}:' || row_key), 1, 8)) AS UBIGINT)::DOUBLE / 4294967296.0)"


def _tokens(column: str) -> str:
    return f"regexp_extract_all(lower(coalesce({column}, '')), '\\w+')"


TOKENIZE_REVIEW_TEXT = f"""
SELECT source_file, row_key, {_tokens('review_body')} AS body_tokens,
  {_tokens('review_headline')} AS headline_tokens, {_tokens('product_title')} AS title_tokens
FROM ({KEYED}) k
"""

REVIEW_WORD_COUNTS = f"""
SELECT source_file, row_key, {words('review_headline')} AS headline_words, {words('review_body')} AS body_words
FROM ({KEYED}) k
"""

SAMPLE_CLEANED_REVIEWS = f"""
SELECT source_file, row_key, {", ".join(_COLS)} FROM ({KEYED}) k WHERE {_u('sample42')} < 0.01
"""

SPLIT_TRAIN_TEST = f"""
SELECT source_file, row_key, CASE WHEN {_u('split42')} < 0.7 THEN 'train' ELSE 'test' END AS split,
  CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END AS label
FROM ({KEYED}) k
"""

ASSIGN_CV_FOLDS = f"""
SELECT source_file, row_key, CAST(floor(3 * {_u('fold42')}) AS INTEGER) AS fold
FROM ({KEYED}) k WHERE {_u('split42')} < 0.7
"""

CROSS_FILE_COPIES = f"""
SELECT row_key, count(DISTINCT source_file) AS file_count, list_sort(list(DISTINCT source_file)) AS files,
  any_value(star_rating) AS star_rating, any_value(review_date) AS review_date
FROM ({KEYED}) k GROUP BY row_key HAVING count(DISTINCT source_file) >= 2
"""

INDEX_PRODUCT_CATEGORIES = f"""
WITH c AS (SELECT product_category, count(*) AS review_count FROM ({CLEANED_REVIEWS}) x GROUP BY product_category)
SELECT product_category, review_count,
  CAST(row_number() OVER (ORDER BY review_count DESC, product_category) - 1 AS DOUBLE) AS category_index
FROM c WHERE product_category IS NOT NULL
UNION ALL
SELECT product_category, review_count,
  CAST((SELECT count(*) FROM c WHERE product_category IS NOT NULL) AS DOUBLE) AS category_index
FROM c WHERE product_category IS NULL
"""

_REVIEW_TOKENS = f"""
SELECT star_rating, unnest(list_distinct({_tokens('review_body')})) AS token FROM ({CLEANED_REVIEWS}) c
"""

TOKEN_RATING_ASSOCIATION = f"""
WITH t AS ({_REVIEW_TOKENS}),
base AS (SELECT avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END) AS share FROM ({CLEANED_REVIEWS}) c)
SELECT token, count(*) AS reviews, avg(star_rating) AS avg_rating,
  avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END) AS positive_share,
  avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END) / nullif(any_value(base.share), 0) AS lift
FROM t, base GROUP BY token
"""

TOP_TOKENS_BY_RATING = f"""
WITH t AS ({_REVIEW_TOKENS}),
c AS (SELECT star_rating, token, count(*) AS reviews FROM t WHERE star_rating IN (1, 2, 3, 4, 5) GROUP BY ALL)
SELECT star_rating, CAST(row_number() OVER (PARTITION BY star_rating ORDER BY reviews DESC, token) AS INTEGER) AS rank,
  token, reviews
FROM c QUALIFY rank <= 20
"""

# Tokens of each keyed row and text field, one row per occurrence.
_FIELD_TOKENS = f"""
SELECT source_file, row_key, 'body' AS field, unnest({_tokens('review_body')}) AS term FROM ({KEYED}) k
UNION ALL
SELECT source_file, row_key, 'headline' AS field, unnest({_tokens('review_headline')}) AS term FROM ({KEYED}) k
UNION ALL
SELECT source_file, row_key, 'title' AS field, unnest({_tokens('product_title')}) AS term FROM ({KEYED}) k
"""

# Bucket of each distinct token: 32-bit MurmurHash3 (x86, seed 42) of its bytes,
# unsigned, modulo 4,096 (valid for power-of-two sizes).
_BUCKETS = """
b AS (
  SELECT term, strlen(term) AS n,
         list_transform(range(strlen(term)),
           lambda i: CAST(CAST('0x' || substr(hex(term), 2 * i + 1, 2) AS INT) AS HUGEINT)) AS x
  FROM vocab
), k4 AS (
  SELECT term, n, list_transform(range(0, n, 4), lambda i:
           ((x[i+1] + 256 * coalesce(x[i+2], 0) + 65536 * coalesce(x[i+3], 0)
             + 16777216 * coalesce(x[i+4], 0)) * 3432918353) % 4294967296) AS ks
  FROM b
), m AS (
  SELECT term, n, list_transform(ks, lambda v:
           ((((v << 15) | (v >> 17)) % 4294967296) * 461845907) % 4294967296) AS ks
  FROM k4
), h0 AS (
  SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1 : n // 4]), lambda h, v:
           ((((xor(h, v) << 13) | (xor(h, v) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296),
           coalesce(ks[n // 4 + 1], 0)), n) AS h
  FROM m
), h1 AS (SELECT term, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM h0
), h2 AS (SELECT term, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM h1
), buckets AS (SELECT term, CAST(xor(h, h >> 16) % 4096 AS INT) AS bucket FROM h2)
"""

_HASHED = f"""
WITH toks AS ({_FIELD_TOKENS}),
vocab AS (SELECT DISTINCT term FROM toks),
{_BUCKETS},
hashed AS (
  SELECT source_file, row_key, field, bucket, CAST(count(*) AS DOUBLE) AS term_count
  FROM toks JOIN buckets USING (term) GROUP BY ALL
)
"""

HASHED_TERM_COUNTS = _HASHED + "SELECT * FROM hashed"

_IDF = f"""
idf AS (
  SELECT field, bucket, count(*) AS doc_freq,
    ln(((SELECT count(*) FROM ({CLEANED_REVIEWS}) c) + 1.0) / (count(*) + 1.0)) AS idf
  FROM hashed WHERE term_count > 0 GROUP BY field, bucket
)
"""

FIT_IDF_WEIGHTS = _HASHED + ", " + _IDF + "SELECT * FROM idf"

TFIDF_REVIEW_VECTORS = _HASHED + ", " + _IDF + """
SELECT source_file, row_key, field, bucket, term_count * idf AS tfidf
FROM hashed JOIN idf USING (field, bucket) WHERE term_count * idf <> 0
"""

# Lexicon sentiment of each keyed row: tokens are letter runs with an optional
# apostrophe part and the marks . ! ? , ; ; modifiers apply to the next word.
_LEXICON = """
lex AS (
  SELECT list(term) FILTER (WHERE kind = 'polar') AS pt, list(weight) FILTER (WHERE kind = 'polar') AS pw,
         list(term) FILTER (WHERE kind = 'intensifier') AS it, list(weight) FILTER (WHERE kind = 'intensifier') AS iw,
         list(term) FILTER (WHERE kind = 'negator') AS nt, list(weight) FILTER (WHERE kind = 'negator') AS nw
  FROM sentiment_lexicon
)
"""


def _sentiment_rows(source: str) -> str:
    return f"""
WITH {_LEXICON},
t AS (
  SELECT s.*, regexp_extract_all(lower(review_body), '[a-z]+(?:''[a-z]+)?|[.!?,;]') AS toks FROM ({source}) s
), c AS (
  SELECT t.*, list_transform(toks, lambda x, i:
    CASE WHEN pw[list_position(pt, x)] IS NULL THEN NULL ELSE greatest(-1.0, least(1.0,
      pw[list_position(pt, x)]
      * coalesce(CASE WHEN i > 1 THEN iw[list_position(it, toks[i - 1])] END, 1.0)
      * coalesce(nw[list_position(nt,
          CASE WHEN i > 1 AND iw[list_position(it, toks[i - 1])] IS NOT NULL
               THEN CASE WHEN i > 2 THEN toks[i - 2] END
               ELSE CASE WHEN i > 1 THEN toks[i - 1] END END)], 1.0))) END) AS contribs
  FROM t, lex
), s AS (
  SELECT c.*, list_filter(contribs, lambda v: v IS NOT NULL) AS hits FROM c
)
SELECT * EXCLUDE (toks, contribs, hits),
  CASE WHEN review_body IS NULL THEN NULL WHEN len(hits) = 0 THEN 0.0 ELSE list_sum(hits) / len(hits) END AS sentiment_score
FROM s
"""


SCORED_SENTIMENT = _sentiment_rows(KEYED)

SCORE_REVIEW_SENTIMENT = f"SELECT source_file, row_key, sentiment_score FROM ({SCORED_SENTIMENT}) x"

AVG_SENTIMENT_BY_RATING = f"""
SELECT star_rating, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment
FROM ({SCORED_SENTIMENT}) x GROUP BY star_rating ORDER BY star_rating
"""

SENTIMENT_BY_CATEGORY = f"""
SELECT product_category, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment,
  avg(star_rating) AS avg_rating, avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM ({SCORED_SENTIMENT}) x GROUP BY product_category
"""

_MEASURES = [
    "helpful_votes", "total_votes", "verified_purchase", "sentiment_score",
    "review_headline_word_count", "review_body_word_count",
]


def _corr(x: str, y: str) -> str:
    if x == y:
        return f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 THEN 1.0 END"
    return (f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END")


CORRELATION_MATRIX = f"""
WITH m AS (
  SELECT CAST(helpful_votes AS DOUBLE) AS helpful_votes, CAST(total_votes AS DOUBLE) AS total_votes,
    CAST(CASE WHEN verified_purchase IS NULL THEN NULL WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END AS DOUBLE) AS verified_purchase,
    sentiment_score,
    CAST({words('review_headline')} AS DOUBLE) AS review_headline_word_count,
    CAST({words('review_body')} AS DOUBLE) AS review_body_word_count
  FROM ({SCORED_SENTIMENT}) x
), d AS (SELECT * FROM m WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MEASURES)})
{" UNION ALL ".join(f"SELECT '{x}' AS col_x, '{y}' AS col_y, {_corr(x, y)} AS r FROM d" for x in _MEASURES for y in _MEASURES)}
"""

UNMATCHED_FREQUENT_TOKENS_BY_FILE = f"""
WITH w AS (
  SELECT source_file,
    unnest(list_distinct(list_filter(regexp_extract_all(lower(review_body), '[a-z]+(?:''[a-z]+)?|[.!?,;]'),
                                     lambda t: regexp_matches(t, '^[a-z]')))) AS token
  FROM ({CLEANED_REVIEWS}) c
), c AS (
  SELECT source_file, token, count(*) AS reviews FROM w
  WHERE token NOT IN (SELECT term FROM sentiment_lexicon) GROUP BY ALL
)
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY reviews DESC, token) AS INTEGER) AS rank,
  token, reviews
FROM c QUALIFY rank <= 20
"""

CATEGORY_SENTIMENT_CORRELATION = f"""
WITH s AS (
  SELECT product_category AS c, date_trunc('month', review_date) AS m, avg(sentiment_score) AS v
  FROM ({SCORED_SENTIMENT}) x WHERE product_category IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS shared_months,
  CASE WHEN count(*) >= 3 AND max(a.v) - min(a.v) >= 1e-9 AND max(b.v) - min(b.v) >= 1e-9
       THEN greatest(-1.0, least(1.0, corr(a.v, b.v))) END AS correlation
FROM s a JOIN s b ON a.m = b.m AND a.c < b.c GROUP BY ALL
"""

_CURRENT = PARSED_REVIEWS.replace("SELECT marketplace", "SELECT product_id, marketplace").replace("landed_reviews", f"({LATEST}) l")

PRODUCT_SENTIMENT_TREND = f"""
WITH q AS (
  SELECT product_id, CAST(date_trunc('quarter', review_date) AS DATE) AS quarter, count(*) AS reviews,
    avg(sentiment_score) AS avg_sentiment, avg(star_rating) AS avg_rating
  FROM ({_sentiment_rows(_CURRENT)}) x
  WHERE product_id IS NOT NULL AND star_rating IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, avg_sentiment <= -1e-9 AND coalesce(lag(avg_sentiment) OVER (PARTITION BY product_id ORDER BY quarter) > -1e-9, false) AS turned_negative
FROM q
"""

MISLEADING_TOKENS_BY_RUN = f"""
WITH l AS (
  SELECT run_id, review_id, source_file, arg_max({{'s': score, 'l': label}}, (scored_at, score, label)) AS x
  FROM prediction_log WHERE score IS NOT NULL GROUP BY ALL
), j AS (
  SELECT run_id, l.x.s > 0.5 AND l.x.l = 0 AS fp, l.x.s <= 0.5 AND l.x.l = 1 AS fn,
    list_distinct({_tokens("regexp_replace(review_body, '[^\\x00-\\x7F]', '', 'g')")}) AS used
  FROM l JOIN ({LATEST}) r USING (review_id)
), runs AS (SELECT run_id, avg(CAST(fp OR fn AS INT)) AS rate FROM j GROUP BY run_id),
t AS (SELECT run_id, fp, fn, unnest(used) AS token FROM j)
SELECT run_id, token, count(*) AS reviews, count(*) FILTER (WHERE fp) AS false_positives, count(*) FILTER (WHERE fn) AS false_negatives,
  avg(CAST(fp OR fn AS INT)) AS error_rate, avg(CAST(fp OR fn AS INT)) / nullif(any_value(rate), 0) AS lift
FROM t JOIN runs USING (run_id) GROUP BY run_id, token
"""
