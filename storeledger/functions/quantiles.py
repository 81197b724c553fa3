"""Exact quantiles by counting, for inputs of any size.

``percentile_disc`` and ``percentile`` merge every distinct value of a column
into a single task. Here the range between a column's least and greatest value
is divided into cells, and one grouped pass counts the values of each cell and
notes its own least and greatest. The cell that holds a wanted rank is the next
range, until a range holds a single value. A range's two ends always lie in
different cells, so every pass narrows it and the search ends by itself. The
driver receives one row per occupied cell, whatever the number of values.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELLS = 1 << 14


def valid_value(df: DataFrame, column: str) -> Column:
    """The column as a double, NULL where it is NULL or NaN."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    cond = c.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
    return F.when(cond, c.cast("double"))


def disc_rank(p: float, n: int) -> int:
    """1-based rank of the non-interpolated quantile: ``ceil(p * n)``, at least 1."""
    return max(1, min(n, math.ceil(p * n - 1e-12)))


def linear_ranks(p: float, n: int) -> tuple[int, int, float]:
    """Ranks (1-based) and weight of the interpolated quantile at ``h = (n - 1) p``."""
    h = (n - 1) * p
    lo = math.floor(h)
    return lo + 1, min(lo + 2, n), h - lo


def _cell(value: Column, low: float, high: float, cells: int) -> Column:
    """The cell of a value between ``low`` and ``high``, rising with it; NULL outside."""
    first, last = max(low, -sys.float_info.max) / 2, min(high, sys.float_info.max) / 2
    scale = min(cells / (last - first), sys.float_info.max) if last > first else 0.0
    place = F.floor((value / 2 - F.lit(first)) * F.lit(scale)).cast("int")
    return (F.when(value == F.lit(low), 0).when(value == F.lit(high), cells + 2)
             .when((value > F.lit(low)) & (value < F.lit(high)), 1 + place))


def select_ranks(df: DataFrame, wanted: dict[str, tuple[float, float, list[int]]],
                 cells: int = CELLS) -> dict[str, dict[int, float]]:
    """Exact values at 1-based ranks of several columns, NULL and NaN left out.

    ``wanted`` gives, per column, its least and greatest value and the ranks.
    ``cells`` is the number of parts that one pass divides a range into.
    """
    found: dict[str, dict[int, float]] = {c: {} for c in wanted}
    # Per range of a column: how many values lie below it, and the ranks it holds.
    ranges = [(c, low, high, 0, sorted(set(ranks))) for c, (low, high, ranks) in wanted.items()]
    while ranges:
        for c, low, high, _, ranks in ranges:
            if low == high:
                found[c].update(dict.fromkeys(ranks, low))
        ranges = [r for r in ranges if r[1] != r[2]]
        if not ranges:
            break
        values = [valid_value(df, c) for c, *_ in ranges]
        placed = F.array(*[F.struct(F.lit(i).alias("range"), v.alias("v"), _cell(v, low, high, cells).alias("cell"))
                           for i, (v, (_, low, high, _, _)) in enumerate(zip(values, ranges))])
        counted = (df.select(F.inline(placed)).where("cell IS NOT NULL").groupBy("range", "cell")
                     .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).toPandas())
        narrower = []
        for i, of_range in counted.sort_values(["range", "cell"]).groupby("range"):
            c, _, _, below, ranks = ranges[i]
            upto = below + of_range["n"].cumsum().to_numpy()
            held: dict[int, list[int]] = {}
            for rank in ranks:
                held.setdefault(int(upto.searchsorted(rank)), []).append(rank)
            for at, inside in held.items():
                cell = of_range.iloc[at]
                narrower.append((c, float(cell["low"]), float(cell["high"]), int(upto[at] - cell["n"]), inside))
        ranges = narrower
    return found


def first_pass_aggregates(df: DataFrame, columns: list[str]) -> list[Column]:
    """Count, least and greatest value per column, where the search starts.

    They can be computed on their own or observed while ``df`` is written
    (``DataFrame.observe``), so they cost no extra scan.
    """
    return [agg(valid_value(df, c)).alias(f"{name}{i}") for i, c in enumerate(columns)
            for name, agg in (("n", F.count), ("low", F.min), ("high", F.max))]


def exact_quantiles(df: DataFrame, spec: dict[str, list[float]], interpolate: bool = False,
                    first_pass: dict | None = None, cells: int = CELLS,
                    ) -> dict[str, tuple[int, dict[float, float | None]]]:
    """Exact quantiles of several columns; NULL and NaN are skipped.

    Without ``interpolate`` the quantile at ``p`` is the value at rank
    ``ceil(p * n)`` (an actual data value). With it, the quantile is
    ``v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h])`` with
    ``h = (n - 1) p`` over the ascending values ``v`` indexed from 0.
    ``first_pass`` may hold the values of :func:`first_pass_aggregates`
    already computed over ``df`` for the columns of ``spec``.
    Returns ``{column: (n, {p: value})}``, values NULL when ``n`` is 0.
    """
    start = first_pass or df.agg(*first_pass_aggregates(df, list(spec))).first().asDict()
    sizes = {c: start[f"n{i}"] for i, c in enumerate(spec)}
    places = {c: {p: linear_ranks(p, n) if interpolate else (disc_rank(p, n), disc_rank(p, n), 0.0) for p in spec[c]}
              for c, n in sizes.items() if n}
    values = select_ranks(df, {c: (start[f"low{i}"], start[f"high{i}"], [k for a, b, _ in places[c].values() for k in (a, b)])
                               for i, c in enumerate(spec) if c in places}, cells)

    def quantile(c: str, p: float) -> float | None:
        if c not in places:
            return None
        a, b, share = places[c][p]
        low, high = values[c][a], values[c][b]
        return low + share * (high - low) if share else low

    return {c: (n, {p: quantile(c, p) for p in spec[c]}) for c, n in sizes.items()}
