"""Bringing a saved table to a new release of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import overwrite_table, saved


def differences(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys``, ``change`` and ``changed_columns`` of every record that differs.

    ``change`` is ``added``, ``removed`` or ``changed``.  ``changed_columns`` names the
    unequal columns of a changed record in table order.  NULL equals NULL and
    nothing else, and text is compared byte for byte.  ``keys`` must name at most
    one record of each table.
    """
    values = [c for c in new.columns if c not in keys]
    before, after = (t.select(*keys, F.struct(F.lit(True).alias("there"), *values).alias(name))
                     for t, name in ((old, "before"), (new, "after")))
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in values]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(unequal) > 0, "changed")
    return (before.join(after, keys, "full").select(*keys, change.alias("change"), unequal.alias("unequal"))
            .where(F.col("change").isNotNull())
            .select(*keys, "change", F.when(F.col("change") == "changed", F.col("unequal")).alias("changed_columns")))


def apply_release(spark: SparkSession, name: str, release: DataFrame, keys: list[str]) -> DataFrame:
    """Make table ``name`` hold exactly the records of ``release`` and return the ``differences``.

    Exact repeated rows count once.  The differences are stored before the table
    is replaced, so a run that stops in between can be repeated.
    """
    release = release.distinct()
    changes = saved(spark, differences(spark.table(name), release, keys), "release-changes")
    overwrite_table(spark, release, name)
    return changes
