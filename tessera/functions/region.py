"""Region filter predicates.

The load keeps rows whose region column holds one of the accepted spellings of
the target province, compared exactly: no trimming, no case folding, Unicode
as stored, NULL never kept.  The codes are an argument; ``QUEBEC_CODES`` is the
configuration the setup jobs use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings of Quebec in the region column, matched exactly as written.
QUEBEC_CODES = ("QC", "Qc", "qc", "Quebec", "Québec", "quebec", "québec", "24")


def region_match(col: Column | str, codes: Sequence[str] = QUEBEC_CODES,
                 dtype: T.DataType | None = None) -> Column:
    """True where ``col`` holds one of ``codes``; NULL input gives NULL, which no filter keeps.

    The predicate is a plain IN list, so the Parquet scan can apply it.

    A string column is compared as is.  A numeric column is compared with the
    numeric codes only, so an integer column holding 24 matches ``"24"`` and a
    double column holding 24.0 matches too, without an ANSI cast error on the
    non-numeric codes.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and isinstance(dtype, T.NumericType):
        nums = []
        for code in codes:
            try:
                nums.append(float(code))
            except ValueError:
                pass
        if not nums:
            return F.lit(False)
        return c.cast("double").isin(nums)
    return c.cast("string").isin(list(codes))


def find_region_column(columns: Sequence[str], hint: str | None = None) -> str | None:
    """The region column of a table: the hint, else the first name containing 'prov'.

    An unknown hint is an error; with no hint and no candidate, None (no filter).
    """
    if hint is not None:
        if hint not in columns:
            raise ValueError(f"region column {hint!r} not among {list(columns)}")
        return hint
    for name in columns:
        if "prov" in name.lower():
            return name
    return None
