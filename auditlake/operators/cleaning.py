"""Bronze -> silver cleaning: filters, type enforcement and deterministic de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import config as C


def filter_not_null(df: DataFrame, column: str = C.LABEL) -> DataFrame:
    """Drop rows whose ``column`` is NULL (rows with no label)."""
    return df.filter(F.col(column).isNotNull())


def filter_range(df: DataFrame, column: str = C.INCUMBENT_SCORE,
                 lo: int = C.SCORE_MIN, hi: int = C.SCORE_MAX) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; NULL is dropped."""
    return df.filter(F.col(column).between(lo, hi))


def enforce_types(df: DataFrame, types: dict[str, str] = C.SILVER_TYPES,
                  strict: bool = True) -> DataFrame:
    """Cast the named columns; strict casts fail on malformed values, lenient ones give NULL."""
    present = {c: t for c, t in types.items() if c in df.columns}

    def cast(c: str, t: str) -> Column:
        return F.col(c).cast(t) if strict else F.expr(f"try_cast(`{c}` as {t})")

    return df.withColumns({c: cast(c, t) for c, t in present.items()})


def _nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that orders rows column by column with NULL after every value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def dedupe_by_key(df: DataFrame, key: str = C.ID, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the smallest row comparing ``columns`` in order, NULLs last.

    Implemented as a ``min`` aggregate of an ordering struct rather than a
    ``row_number`` window: the aggregate combines map-side, so a key repeated
    millions of times is reduced before the shuffle instead of landing whole
    in one task, and the survivor does not depend on partitioning.
    """
    columns = list(columns or df.columns)
    order = [c for c in columns if c != key]
    best = (df.groupBy(key)
            .agg(F.min(_nulls_last_key(order)).alias("_best")))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns])


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def silver_table(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Bronze screening rows -> silver: labelled, score in 1..10, typed, one row per id.

    The filters run first so they reach the Parquet scan as pushed filters,
    then the projection narrows the shuffle to the 11 silver columns.  A row
    dropped by the filters never decides a survivor.
    """
    kept = filter_range(filter_not_null(bronze))
    typed = enforce_types(project_columns(kept, C.SILVER_COLUMNS), strict=strict)
    return dedupe_by_key(typed, C.ID, C.SILVER_COLUMNS)
