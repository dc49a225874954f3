"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of the documents kept for testing; a null ``doc_id`` is not held out."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


#: Hashes are compared with shares of this number.
_WHOLE = 1 << 62


def share(rows: int, wanted: int) -> int:
    """How many of ``1 << 62`` hash values choose a row, so that about ``wanted`` of ``rows`` are chosen."""
    return min(_WHOLE * wanted // rows, _WHOLE)


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``doc_id``.

    Labels with fewer rows keep them all.  The column ``stands_for`` says how
    many rows of its label a chosen row represents.  The number of labels must
    be small.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.lit(0)
    for value, n in counts.items():
        chosen = F.when(F.col(label) == F.lit(value), F.lit(share(n, per_label))).otherwise(chosen)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_WHOLE)) < chosen).withColumn("stands_for", _WHOLE / chosen)
