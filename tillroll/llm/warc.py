"""WARC archives in which repeated payloads are stored once.

Headers are grouped by payload digest; every later copy of a payload becomes a
revisit record that names the first response. The archives are then written
anew with fresh headers, compressed by gzip, and can be read back record by record.
"""

from __future__ import annotations

import gzip
import hashlib
from io import BytesIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import join_salted, read
from tillroll.session import scratch_folder

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def resolve_revisits(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """``page_id, url, payload`` with payload_bytes, payload_digest and refers_to.

    ``refers_to`` is the smallest page_id with an equal payload of at least
    ``smallest`` bytes, NULL on that page itself and on smaller payloads. A NULL
    html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload.cast("binary"), 256).alias("payload_digest"),
    )
    groups = (
        headed.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return join_salted(headed, groups, "payload_digest", "page_id").withColumn("refers_to", refers).drop("first")


def write_archives(resolved: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write one record per row to ``folder``; control characters in a URL are escaped.

    A record ends in two line breaks, which is the separator of Spark's text
    writer, so tasks write archives directly and commit them like any table.
    Each file is compressed as a whole; gunzip gives the plain archive.
    """
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.col("payload"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.coalesce("page_id", F.lit(-1)))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(header("WARC-Refers-To", record_id(F.col("refers_to"))), header("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 header("WARC-Original-Length", F.col("payload_bytes").cast("string")))).otherwise(""),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block,
    )
    writer = resolved.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="gzip")


def parse_records(data: bytes):
    """Yield (headers, payload) of each record of a compressed archive; lengths, not separators, find the next one."""
    with gzip.open(BytesIO(data)) as archive:
        while archive.readline():  # the version
            lines = iter(archive.readline, CRLF.encode())
            headers = dict(line.decode("utf-8").removesuffix(CRLF).split(": ", 1) for line in lines)
            yield headers, archive.read(int(headers["Content-Length"]))
            archive.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; a response's digest is recomputed."""
    number = lambda urn: int(urn[len("<urn:page:") : -1])

    def rows(batches):
        for batch in batches:
            for content in batch["content"]:
                part = []
                for h, payload in parse_records(content):
                    first = h["WARC-Type"] == "response"
                    digest = hashlib.sha256(payload).hexdigest() if first else h["WARC-Payload-Digest"].removeprefix("sha256:")
                    length = len(payload) if first else int(h["WARC-Original-Length"])
                    refers = None if first else number(h["WARC-Refers-To"])
                    part.append((number(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], digest, length, refers, payload))
                    if len(part) == 1000:
                        yield _frame(part)
                        part = []
                if part:
                    yield _frame(part)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(rows, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return frame.astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    target = scratch_folder(spark, "warc")
    write_archives(resolve_revisits(read(spark, folder, "pages")), target)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
