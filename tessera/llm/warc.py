"""Content-addressed web archive: WARC headers and payloads in separate tables.

``payloads`` holds each distinct payload once under its SHA-256, ``headers``
holds the exact header block of every record.  Reading joins them back into
whole WARC 1.1 records and checks each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table, scratch_path

#: Equal payloads of at least this many bytes are archived once and revisited.
REVISIT_BYTES = 1000
CRLF = "\r\n"


#: What a revisit record says about the payload it leaves out.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of records with equal large payloads the one with the largest ``page_id``
    is the response and the others revisit it.  A null html is an empty
    payload, a null url leaves out the target header, and line breaks in a url
    are percent-encoded.  A record without ``page_id`` is always a response, with
    a random record id.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    recs = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("key", F.sha2("payload", 256)))
    recs.select("key", "payload").dropDuplicates(["key"]).write.parquet(f"{path}/payloads")

    thin = recs.select("page_id", "url", "key", F.length("payload").alias("bytes"),
                       F.sha1("payload").alias("sha1"))
    newest = (thin.where(F.col("bytes") >= REVISIT_BYTES)
              .groupBy("key").agg(F.max("page_id").alias("response_id")))
    revisit = F.coalesce(F.col("page_id") < F.col("response_id"), F.lit(False))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat(F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("page:"), F.col("page_id")), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.when(revisit, line("WARC-Refers-To", F.concat(
            F.lit("<urn:page:"), F.col("response_id"), F.lit(">")))),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
        line("WARC-Target-URI", uri)), F.lit(CRLF * 2))
    (thin.join(newest, "key", "left").select("key", header.alias("header"))
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every record from an archive.

    ``record`` is the exact WARC record, so the concatenated column is a valid
    WARC file.  Sizes and digests are taken from the stored payload.  A payload
    that no longer matches its key stops the read with an error.
    """
    stored = F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("key"))).cast("binary"))
    payloads = (spark.read.parquet(f"{path}/payloads").select("key", stored.alias("payload"))
                .withColumn("payload_bytes", F.length("payload").cast("long"))
                .withColumn("payload_digest", F.sha1("payload")))

    def field(name: str, pattern: str) -> F.Column:
        found = F.regexp_extract("header", rf"(?md)^{name}: {pattern}\r$", 1)
        return F.when(found != "", found)

    kind = field("WARC-Type", r"(\w+)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{path}/headers").join(payloads, "key").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", kind.alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        F.concat(F.encode("header", "UTF-8"), body, F.lit((CRLF * 2).encode())).alias("record"),
        "payload")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records.

    ``record_bytes`` and ``record_digest`` are of the whole rebuilt record.
    """
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path)
    return (read_archive(spark, path)
            .withColumns({"record_bytes": F.length("record").cast("long"), "record_digest": F.sha1("record")})
            .drop("record", "payload"))
