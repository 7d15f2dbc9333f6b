"""Jobs of ``(spark, root)`` that apply each operator to its whole table."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir
from . import html_text, line_dedup, mixing, neighbours, packing, piece_counts, simhash, toxicity, warc, word_bpe
from .storage import read_documents, stored


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = simhash.group_near_copies(read_documents(spark, root))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = word_bpe.encode(read_documents(spark, root).select("doc_id", "text"), path, decoded="decoded")
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = piece_counts.count_tokens(read_documents(spark, root).select("doc_id", "text"), path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four in five labels."""
    docs = read_documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit(docs, read_documents(spark, root, "labels").where(~held_out))
    scored = toxicity.score(docs, model, out="score").withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that occur earlier."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    folder = fresh_dir(spark, "warc")
    warc.write_archives(read_documents(spark, root, "pages"), folder)
    records = warc.read_archives(spark, folder)
    page = lambda c: F.regexp_extract(c, f"{warc.PAGE_URN}(-?[0-9]+)>", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    revisit = F.col("record_type") == "revisit"
    rows = stored(records.select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(warc.base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    ), "records")
    # A revisit's payload is that of the response with its digest.
    full = rows.where(~revisit).groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = rows.where(revisit).drop("payload_bytes").join(full, "payload_digest", "left").select(rows.columns)
    return rows.where(~revisit).union(revisits)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    docs = read_documents(spark, root).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = stored(docs, "sizes")
    sums = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = mixing.mix(docs, F.col("size"), F.array("source"))
    joined = mixed.join(F.broadcast(stored(sums, "sources").withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "source", "size", "source_size", F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_documents(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = html_text.extract_text(read_documents(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


@F.pandas_udf(T.LongType())
def _ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of token ids as little-endian unsigned 32-bit numbers."""
    return pd.Series([zlib.crc32(np.asarray(x, "<u4")) for x in ids], dtype="int64")


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces that all documents make in training sequences of up to 1,024 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_documents(spark, root).select("doc_id", "text"), path, most=1024)
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
