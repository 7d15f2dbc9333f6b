"""Column names and schemas shared by the jobs."""

from pyspark.sql import types as T

# The fourteen review columns of a landed review file, in file order.
REVIEW_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

# The ten columns the cleaning job keeps, in output order (source_file follows).
CLEANED_COLUMNS = [
    "marketplace",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.DoubleType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The three text fields that feed the model, with the short names used in
# feature tables.
TEXT_FIELDS = [
    ("body", "review_body"),
    ("headline", "review_headline"),
    ("title", "product_title"),
]

# Number of hash buckets per text field.
NUM_HASH_BUCKETS = 4096
