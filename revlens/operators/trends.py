"""How sentiment moves over time, by product and between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import to_date_strict, to_number
from ..functions.sentiment import Lexicon, sentiment_score
from ..functions.text import strip_non_ascii
from ..sources.sinks import stored

# Means closer to zero, and values closer to each other, count as equal.
EQUAL = 1e-9


def product_sentiment_trend(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Reviews, mean sentiment and mean rating of each product and quarter, and
    whether its reviews turned negative since the last quarter that has any.

    ``current`` is one row per review id (see ``latest_review_versions``).
    Reviews without a valid rating, date, body or product are left out.
    """
    reviews = current.select(
        "product_id",
        F.trunc(to_date_strict("review_date"), "quarter").alias("quarter"),
        sentiment_score(strip_non_ascii("review_body"), lexicon).alias("sentiment"),
        to_number("star_rating").alias("rating"),
    ).na.drop()
    quarters = reviews.groupBy("product_id", "quarter").agg(
        F.count("*").alias("reviews"), F.avg("sentiment").alias("avg_sentiment"), F.avg("rating").alias("avg_rating")
    )
    negative = F.col("avg_sentiment") <= -EQUAL
    # One row a quarter, so a product has few, however many its reviews.
    before = F.lag(negative).over(Window.partitionBy("product_id").orderBy("quarter"))
    return quarters.withColumn("turned_negative", negative & F.coalesce(~before, F.lit(False)))


def category_sentiment_correlation(scored: DataFrame, score: str = "score") -> DataFrame:
    """Pearson correlation of the monthly mean sentiment of every two categories.

    Rows are first reduced to one value per category and month. Pairs meet in
    the months that both have, each weighing the same; ``correlation`` is null
    with fewer than three, or when one side does not vary.
    """
    month = F.trunc("review_date", "month").alias("month")
    dated = scored.where(F.col("product_category").isNotNull() & F.col("review_date").isNotNull())
    series = stored(dated.groupBy("product_category", month).agg(F.avg(score).alias("value")), "monthly_sentiment")
    a, b = (series.select("month", F.col("product_category").alias(f"category_{s}"), F.col("value").alias(s)) for s in "ab")
    varies = lambda c: F.max(c) - F.min(c) >= EQUAL
    # Spark computes every aggregate before it tests a condition, and its own
    # correlation divides by zero when a side is constant; here the division waits.
    correlation = F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, "month").where("category_a < category_b").groupBy("category_a", "category_b")
        .agg(F.count("*").alias("shared_months"), F.when((F.count("*") >= 3) & varies("a") & varies("b"), correlation).alias("r"))
        .select("category_a", "category_b", "shared_months", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")).alias("_r"), "r")
        .select("category_a", "category_b", "shared_months", F.when(F.col("r").isNotNull(), F.col("_r")).alias("correlation"))
    )
