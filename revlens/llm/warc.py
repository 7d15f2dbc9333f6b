"""Write web pages to WARC archives and read archives back.

Archives are cut at every occurrence of the record magic, wherever it stands.
Each piece names the offset at which the next record must begin. Following
these offsets from the start of a file by pointer jumping keeps the true
records; magic inside a payload is never reached and returns to its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
PAGE_URN = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of bytes in upper-case base32, by groups of five bytes."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
    key: str = "page_id", url: str = "url", html: str = "html",
) -> None:
    """Write one record a page to gzipped WARC files in ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    largest key is a response and the others are revisits that refer to it and
    carry no payload. Null html is an empty payload. Rows that repeat the
    largest key are all responses.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    shared = rows.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1 and first is not null").select("digest", "first"), "payloads")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")) & (F.col("bytes") >= min_bytes)
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    body = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("id"), F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "),
        F.translate(F.coalesce("url", F.lit("")), "\r\n", ""), F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn("first"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(END), body,
    )
    rows.join(shared, "digest", "left").select(record.alias("value")).write.option("lineSep", END).text(folder, compression="gzip")


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Text between two magics: its file, and where the magic before it begins.
    The piece before a file's first magic begins before the file."""
    read = spark.read.option("lineSep", MAGIC).text(folder)
    read = read.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    order = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("value") + len(MAGIC)
    return read.select("file", "value", (F.coalesce(F.sum(size).over(order), F.lit(0)) - len(MAGIC)).alias("at"))


def _header(name: str) -> Column:
    """A header's value, or an empty string."""
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def true_spans(candidates: DataFrame) -> DataFrame:
    """Stretches (file, start, stop) of offsets at which true records begin.

    ``candidates`` has file, at and next, the offset that follows the record if
    there is one at ``at``. Candidates that lead to the very next candidate
    form a stretch; only the leaps between stretches are followed.
    """
    order = Window.partitionBy("file").orderBy("at")
    broken = ~F.col("next").eqNullSafe(F.lead("at").over(order))
    rows = candidates.where("at >= 0").withColumn("broken", broken.cast("long"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = stored(rows.withColumn("part", F.coalesce(F.sum("broken").over(earlier), F.lit(0))), "candidates")
    ends = rows.groupBy("file", "part").agg(F.max("at").alias("stop"))
    target = rows.select("file", F.col("at").alias("next"), F.col("part").alias("to"))
    leaps = stored(rows.where("broken = 1").join(target, ["file", "next"]).select("file", "part", "to", F.col("next").alias("start")), "leaps")
    reached = rows.where("at = 0").select("file", "part")
    hops, before = leaps.select("file", "part", "to"), 0
    while not hops.isEmpty():
        reached = stored(reached.union(reached.join(hops, ["file", "part"]).select("file", "to")).distinct(), "reached")
        if (count := reached.count()) == before:
            break
        before = count
        onward = hops.select("file", F.col("part").alias("to"), F.col("to").alias("further"))
        hops = stored(hops.join(onward, ["file", "to"]).select("file", "part", F.col("further").alias("to")), "hops")
    entries = leaps.join(reached, ["file", "part"]).select("file", F.col("to").alias("part"), "start")
    entries = entries.union(rows.where("at = 0").select("file", "part", "at"))
    return entries.join(ends, ["file", "part"]).select("file", "start", "stop")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files in ``folder``: file, offset,
    record_type, record_id, url, refers_to, payload_digest (as the headers have
    them, empty if missing) and payload, the bytes after any HTTP header.

    Plain and gzipped files are read; offsets count unpacked bytes. Bytes
    before the first record and after a damaged one belong to no record.
    """
    pieces = _pieces(spark, folder)
    head = pieces.select("file", "at", F.substring_index("value", END, 1).alias("header"))
    length = _header("Content-Length").try_cast("long") if hasattr(Column, "try_cast") else _header("Content-Length").cast("long")
    after = F.col("at") + len(MAGIC) + F.octet_length("header") + 2 * len(END)
    spans = true_spans(head.select("file", "at", (after + length).alias("next")))
    spans = stored(spans.groupBy("file").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")
    true = F.exists("spans", lambda s: (F.col("at") >= s["start"]) & (F.col("at") <= s["stop"]))
    order = Window.partitionBy("file").orderBy("at")
    owned = pieces.join(spans, "file").withColumn("offset", F.last(F.when(true, F.col("at")), ignorenulls=True).over(order))
    rest = Window.partitionBy("file", "offset").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    records = owned.where("offset is not null").withColumn("value", F.array_join(F.collect_list("value").over(rest), MAGIC)).where("at = offset")
    records = records.withColumn("header", F.substring_index("value", END, 1)).withColumn(
        "block", F.expr(f"substring(cast(value as binary), octet_length(header) + {len(END) + 1}, cast(regexp_extract(header, '(?im)^Content-Length:[ \\t]*([0-9]+)', 1) as int))")
    )
    http = F.when(F.substring(F.col("block"), 1, 5) == F.lit(b"HTTP/"), F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)).otherwise(0)
    return records.withColumn("http", http).select(
        "file", "offset", _header("WARC-Type").alias("record_type"), _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Target-URI").alias("url"), _header("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Payload-Digest").alias("payload_digest"),
        F.expr("substring(block, http + 1, octet_length(block) - http)").alias("payload"),
    )
