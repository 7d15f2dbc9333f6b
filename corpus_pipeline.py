"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import line_dedup, mixing, simhash, toxicity, word_bpe
from revlens.llm.storage import read_documents, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic.

    Null and empty texts hold no toxic word and stay, as do repeated rows. Without
    labels of both kinds all documents get the share of toxic labels.
    """
    model = toxicity.fit(docs, read_documents(spark, root, "labels"))
    return toxicity.score(docs.select(*COLUMNS), model).where("toxicity < 0.5").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier; those that were copies
    throughout go, those that had no text before stay."""
    cut = line_dedup.drop_repeated_passages(docs.select(*COLUMNS))
    left = cut.where((F.col("removed_lines") == 0) | (F.col("text") != ""))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id.

    Rows are told apart by id and text, so null and repeated ids do no harm; of
    rows that are equal in both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.select(*COLUMNS).withColumn("_row", row)
    groups = simhash.group_near_copies(docs, key="_row")
    # Most documents stay, so the few that go are listed.
    gone = stored(groups.where("_row != component_id").select("_row").distinct(), "copies")
    repeated = stored(groups.where("_row = component_id").groupBy("_row").agg(F.count("*").alias("n")).where("n > 1").select("_row"), "repeated")
    left = docs.join(gone.hint("merge"), "_row", "left_anti")
    once = left.join(repeated, "_row", "left_anti")
    return once.union(left.join(repeated, "_row", "left_semi").select(once.columns).dropDuplicates(["_row"])).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a weighted mix of the sources takes, as often as it does.

    Documents without a source form a source of their own. Null and empty texts
    have no words, so they come at most once for each pass over their source.
    """
    mixed = mixing.mix(docs.select(*COLUMNS), mixing.word_count(F.col("text")), F.array("source"))
    return mixed.select(*COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, with the text they decode to. Null texts are
    encoded as empty ones, which have no ids; repeated rows return as often."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.encode(docs.select("doc_id", "source", "text"), path, decoded="decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline")
    return docs
