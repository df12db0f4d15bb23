"""Completing band grids and ranking small result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import bands as B


def complete_bands(
    agg: DataFrame,
    band_col: str,
    scheme: B.Scheme,
    keys: Sequence[str] = (),
    zero_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a row for every band missing from an aggregate.

    With ``keys``, every key combination present in ``agg`` gets all bands of
    ``scheme``; without, the result has exactly one row per band.  Columns in
    ``zero_cols`` are 0 in added rows, the others NULL.  Each combination gathers
    its bands, at most as many as the scheme has, so ``agg`` is evaluated once.
    """
    values = [c for c in agg.columns if c not in (*keys, band_col)]
    rows = F.collect_list(F.struct(F.col(band_col).alias("band"), F.struct(*values).alias("row")))
    found = agg.groupBy(*keys).agg(F.map_from_entries(F.filter(rows, lambda r: r["band"].isNotNull())).alias("_found"))
    grid = found.select(*keys, F.explode(B.band_labels(scheme)).alias(band_col), "_found")
    out = grid.select(*keys, band_col, *[F.col("_found")[F.col(band_col)][c].alias(c) for c in values])
    return out.fillna(0, subset=list(zero_cols)) if zero_cols else out


def position(order_cols: Sequence, zero_based: bool = False):
    """Row position over an already aggregated (small) table in the given order."""
    rn = F.row_number().over(Window.orderBy(*order_cols))
    return rn - 1 if zero_based else rn
