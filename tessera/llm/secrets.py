"""Secret scanning with multipart credentials, in DataFrame expressions only.

Strong secrets (long assigned values, access keys, long hex strings) are
reported wherever they stand.  A short assigned value is weak evidence alone.
It is reported, together with its partners, only when a login and an endpoint
start within the same scope, found by an interval join of the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table, saved

KEY_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN_KEY = rf"(?i:password|passwd|secret|token|api_?key){KEY_SIGN}"
VALUE = "[A-Za-z0-9+/_.=-]"
#: kind: (pattern, group whose length counts, least length), in reporting order.
PARTS = {
    "assign": (rf"{ASSIGN_KEY}({VALUE}+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "login": (rf"(?i:user_?name|user|login|client_?id){KEY_SIGN}([A-Za-z0-9@._-]+)", 1, 3),
    "endpoint": (r"""[A-Za-z][A-Za-z0-9+.]{1,19}://[^\s"'<>]+""", 0, 8),
}
STRONG = ["assign", "access", "hex"]
ORDER = [*PARTS, "short"]
#: Least length of a weak assigned value, and the code points between parts of one credential.
SHORT = 6
SCOPE = 200


def text_digest() -> Column:
    """Key of a row's text; equal texts hold equal spans.  A null text counts as empty."""
    return F.md5(F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8"))


def _matches(kind: str) -> Column:
    """Each match with the lengths needed to place it: split gives the gaps between matches."""
    pattern, group, _ = PARTS[kind]
    text = F.col("text")
    every = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    sized = F.transform(every, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.char_length(x["gap"]).alias("gap"),
        F.char_length(x["found"]).alias("length"), F.char_length(x["value"]).alias("value")))
    return F.when(text.rlike(pattern), sized)


def parts(docs: DataFrame) -> DataFrame:
    """Every part of every distinct text: ``digest, kind, start, end``, in code points."""
    found = F.filter(F.array(*[_matches(k) for k in PARTS]), lambda x: x.isNotNull())
    rows = (docs.select(text_digest().alias("digest"), F.explode(F.flatten(found)).alias("m"))
            .select("digest", "m.*").distinct())
    upto = Window.partitionBy("digest", "kind").orderBy("nth")
    least = F.create_map(*[F.lit(x) for k, v in PARTS.items() for x in (k, v[2])])
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(upto)
    strong = F.col("value") >= least[F.col("kind")]
    weak = (F.col("kind") == "assign") & (F.col("value") >= SHORT)
    return (rows.withColumn("end", end).where(F.col("length").isNotNull() & (strong | weak))
            .select("digest", F.when(strong, F.col("kind")).otherwise("short").alias("kind"),
                    (F.col("end") - F.col("length")).alias("start"), "end"))


def credentials(found: DataFrame) -> DataFrame:
    """The parts of credentials whose secret is short: short value, logins and endpoints.

    Interval join: parts are cut into buckets one scope wide, and each short
    value meets only the parts of its own and the two neighbouring buckets.
    """
    bucket = F.floor(F.col("start") / SCOPE)
    short = found.where(F.col("kind") == "short").select(
        "digest", F.struct("kind", "start", "end").alias("secret"),
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    others = found.where(F.col("kind").isin("login", "access", "endpoint")).select(
        "digest", F.struct("kind", "start", "end").alias("part"), bucket.alias("bucket"))
    near = F.abs(F.col("part.start") - F.col("secret.start")) <= SCOPE
    is_endpoint = F.col("part.kind") == "endpoint"
    whole = (short.join(others, ["digest", "bucket"]).where(near)
             .groupBy("digest", "secret")
             .agg(F.collect_set("part").alias("with"),
                  F.bool_or(is_endpoint).alias("where"), F.bool_or(~is_endpoint).alias("who"))
             .where(F.col("where") & F.col("who")))
    return (whole.select("digest", F.explode(F.array_append("with", F.col("secret"))).alias("p"))
            .select("digest", "p.*").distinct())


def text_spans(found: DataFrame) -> DataFrame:
    """``digest`` and its sorted ``spans``, for texts that hold a secret."""
    strong = found.where(F.col("kind").isin(STRONG))
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    return (strong.unionByName(credentials(found)).distinct().groupBy("digest")
            .agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")))
                 .alias("spans")))


def redact(spark: SparkSession, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Every row of ``docs`` with the secrets of its text replaced by ``mask``.

    Columns stay as they are; ``n_chars``, where present, follows the new text.
    In a text with a multipart credential every short assigned value goes too.
    A null text stays null.
    """
    linked = (credentials(saved(spark, parts(docs), "secret-parts"))
              .where(F.col("kind") == "short").select(F.col("digest").alias("__digest")).distinct()
              .withColumn("__linked", F.lit(True)))
    value, keep = F.col("text"), F.lit("$1" + mask)
    for pattern, new in ((rf"({ASSIGN_KEY}){VALUE}{{12,}}", keep), (r"AKIA[A-Z0-9]{14,}", mask),
                         (PARTS["hex"][0], mask)):
        value = F.regexp_replace(value, F.lit(pattern), new if isinstance(new, Column) else F.lit(new))
    short = F.regexp_replace(value, F.lit(rf"({ASSIGN_KEY}){VALUE}{{{SHORT},}}"), keep)
    out = (docs.withColumn("__digest", text_digest()).join(linked, "__digest", "left")
           .withColumn("text", F.when(F.col("__linked"), short).otherwise(value)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, their digest and all spans.

    Spans read ``kind:start:end``.  Repeated rows are reported once each; a row
    without secrets has zero counts and empty spans.
    """
    docs = read_table(spark, folder, "documents")
    found = text_spans(saved(spark, parts(docs), "secret-parts"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter(spans, lambda x: x["kind"].isin(STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (docs.select("doc_id", text_digest().alias("digest")).join(found, "digest", "left")
            .select("doc_id", *[count(k) for k in STRONG],
                    F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"),
                    joined(spans).alias("spans")))
