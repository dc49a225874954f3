"""Column-name cleaning to snake_case.

A word ends where an ASCII upper-case letter follows a lower-case one, and at
every character other than ASCII letters and digits.  Acronyms are therefore
not split (``CSDuid`` -> ``csduid``) and accented letters separate words.
Cleaning is idempotent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Letters and digits up to the next separator or change from lower to upper case.
_WORD = re.compile(r"(?:[A-Z0-9]|[a-z](?![A-Z]))*[A-Za-z0-9]")


def clean_name(name: str) -> str:
    """Snake_case form of one column name: its words, joined."""
    return "_".join(_WORD.findall(name)).lower()


def check_clean_names(columns: Sequence[str]) -> list[str]:
    """Cleaned names, raising when one comes out empty or two collide."""
    cleaned = [clean_name(c) for c in columns]
    empty = [raw for raw, new in zip(columns, cleaned) if not new]
    if empty:
        raise ValueError(f"columns {empty} have an empty cleaned name")
    counts = Counter(cleaned)
    clashes = {new: [raw for raw, n in zip(columns, cleaned) if n == new]
               for new, k in counts.items() if k > 1}
    if clashes:
        raise ValueError(f"cleaned column names collide: {clashes}")
    return cleaned


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection."""
    return df.toDF(*check_clean_names(df.columns))
