"""Exact order statistics without funnelling a table through one task.

A window with no PARTITION BY, or a sort followed by ``zipWithIndex``-style
numbering, puts every row through one task.  The helpers here cut the order
into ranges, work inside each range in parallel, and add exact offsets computed
from a table with one row per range.  Where the cuts fall only decides how
evenly the work is spread; every result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.session import cut_lineage


RANGE_BITS = 16
"""A range holds up to 2 to this power rows, so that the ranges spread evenly over the tasks."""


def _ranges(df: DataFrame, order: Sequence[str | Column], descending: bool = False, unneeded: Sequence[str] = ()) -> DataFrame:
    """Sort ``df`` and cut it into consecutive ranges, numbered by ``_range``.

    ``_at`` rises by one from row to row inside a range.  The sorted rows are
    written, without the ``unneeded`` columns, so that every later pass sees the
    same order and cuts.
    """
    # Expressions become columns, so that they are not computed again for every comparison.
    computed = {f"_key{i}": c for i, c in enumerate(order) if not isinstance(c, str)}
    names = [c if isinstance(c, str) else f"_key{i}" for i, c in enumerate(order)]
    by = [F.col(c).desc() if descending else F.col(c).asc() for c in names]
    ordered = df.withColumns(computed).repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = ordered.drop(*computed, *unneeded).withColumn("_at", F.monotonically_increasing_id())
    return cut_lineage(numbered, df.sparkSession, "ranges").withColumn("_range", F.shiftright("_at", RANGE_BITS))


def _place() -> Column:
    """The 0-based place of a row in its range."""
    return F.col("_at").bitwiseAND((1 << RANGE_BITS) - 1)


def _sums_before(ranged: DataFrame, sums: dict[str, Column], groups: Sequence[str] = ()) -> DataFrame:
    """One row per range (and group in it): each sum over all earlier ranges."""
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *groups).agg(*[c.alias(name) for name, c in sums.items()])
    return totals.select("_range", *groups, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])


def positions(df: DataFrame, order_cols: Sequence[str], out: str = "position") -> DataFrame:
    """Add the exact 0-based rank of each row in ascending ``order_cols`` order, nulls first.

    Rows tied on every order column get distinct, arbitrary positions, so the
    columns should identify a row.
    """
    ranged = _ranges(df, order_cols)
    numbered = ranged.join(_sums_before(ranged, {"_before": F.count(F.lit(1))}), "_range")
    return numbered.select(*df.columns, (_place() + F.col("_before")).cast("long").alias(out))


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = True, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Running sums of ``sum_cols`` in ``order_col`` order, each row included, per group.

    ``order_col`` must be unique in its group (pre-aggregate ties first) and the
    group columns not null.  Returns the input columns plus ``cum_<c>`` for each
    summed column.  A group may span many ranges.
    """
    return _running(_ranges(df, [*group_cols, order_col], descending), sum_cols, group_cols)


def running_sums(df: DataFrame, order: Sequence[str], sum_cols: Sequence[str]) -> DataFrame:
    """Add ``cum_<c>``: the sum of each column over the rows up to and including each one in ascending ``order``.

    Rows tied on the whole order come in an arbitrary order.  The columns that
    only give the order are left out of the result.
    """
    return _running(_ranges(df, order, unneeded=order), sum_cols)


def _running(ranged: DataFrame, sum_cols: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    upto = Window.partitionBy("_range", *groups).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranged.select("*", *[F.sum(c).over(upto).alias(f"_in_{c}") for c in sum_cols])
    joined = inside.join(_sums_before(ranged, {f"_before_{c}": F.sum(c) for c in sum_cols}, groups), ["_range", *groups])
    kept = [c for c in ranged.columns if c not in ("_at", "_range")]
    return joined.select(*kept, *[(F.col(f"_in_{c}") + F.col(f"_before_{c}")).alias(f"cum_{c}") for c in sum_cols])


def previous_values(df: DataFrame, order: Sequence[str | Column], value: Column, length: int, out: str) -> DataFrame:
    """Add ``<out>1`` to ``<out><length>``: ``value`` of the row so many rows before each one in ascending ``order``.

    The order should identify a row; where there is no such row the value is
    null.  Each range takes over the last values of the ranges before it, so no
    run of rows, however long, has to lie in one task.
    """
    ranged = _ranges(df, order)
    sizes = ranged.groupBy("_range").agg(F.max("_at").alias("_last"))
    ends = ranged.join(sizes, "_range").where(F.col("_at") > F.col("_last") - length).select("_range", F.struct("_at", value.alias("value")).alias("_end"))
    ends = ends.groupBy("_range").agg(F.sort_array(F.collect_list("_end")).alias("_ends"))
    # One row per range; the last ``length`` ranges hold at least as many rows.
    before = Window.orderBy("_range").rowsBetween(-length, -1)
    carried = ends.select("_range", F.slice(F.reverse(F.flatten(F.collect_list("_ends").over(before))), 1, length)["value"].alias("_carried"))
    inside = Window.partitionBy("_range").orderBy("_at")
    joined = ranged.select("*", *[F.lag(value, k).over(inside).alias(f"{out}{k}") for k in range(1, length + 1)]).join(carried, "_range")
    return joined.select(*df.columns, *[
        F.when(_place() >= k, F.col(f"{out}{k}")).otherwise(F.get("_carried", (F.lit(k - 1) - _place()).cast("int"))).alias(f"{out}{k}")
        for k in range(1, length + 1)])


def kth_smallest_timestamp(df: DataFrame, ts_col: str, k: int):
    """The timestamp at 0-based index ``k`` of the ascending order, found exactly.

    Narrows the time range level by level (hour, second, millisecond,
    microsecond); each level is one aggregate whose result has at most a few
    thousand rows, and stops as soon as the chosen bucket holds one instant.
    Returns a ``datetime`` or None if ``k`` is out of range.
    """
    t = F.unix_micros(F.col(ts_col).cast("timestamp"))
    base = df.select(t.alias("_t")).filter(F.col("_t").isNotNull())
    lo, hi, rank = None, None, k
    for width in (D.MICROS_PER_HOUR, 1_000_000, 1_000, 1):
        part = base
        if lo is not None:
            part = part.filter((F.col("_t") >= F.lit(lo)) & (F.col("_t") < F.lit(hi)))
        rows = sorted(
            part.groupBy(F.floor(F.col("_t") / F.lit(width)).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("_t").alias("mn"), F.max("_t").alias("mx"))
            .collect(),
            key=lambda r: r["b"],
        )
        seen = 0
        chosen = None
        for r in rows:
            if rank < seen + r["n"]:
                chosen = r
                break
            seen += r["n"]
        if chosen is None:
            return None
        rank -= seen
        if chosen["mn"] == chosen["mx"] or width == 1:
            return _micros_to_datetime(chosen["mn"])
        lo, hi = chosen["b"] * width, (chosen["b"] + 1) * width
    return None


def _micros_to_datetime(us: int):
    import datetime as _dt

    # With its zone, so that a literal made of it does not shift with the driver's own zone.
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=int(us))


def _targets(n: Column, probs: Sequence[float]) -> Column:
    """Per wanted quantile: its index, the two ranks around position q * (n - 1), and the position."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("qi"),
                F.floor(F.lit(float(q)) * (n - 1)).alias("lo"),
                F.ceil(F.lit(float(q)) * (n - 1)).alias("hi"),
                (F.lit(float(q)) * (n - 1)).alias("pos"),
            )
            for i, q in enumerate(probs)
        ]
    )


def values_near_ranks(values: DataFrame, probs: Sequence[float], margin: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """The distinct values of ``_v`` around each quantile's position, with their ranks, per group ``_g``.

    A sketch cuts each group's values into ranges, a narrow one (``margin`` to
    both sides) around each wanted quantile.  The ranges are counted, and only
    the values of those that hold a wanted position are shuffled and ranked.
    Returns one row per group with its count ``n``, and rows with the value, its
    ranks [_start, _end) and the wanted ``_targets`` of its range.
    """
    spark = values.sparkSession
    cuts = sorted({c for q in probs for c in (float(q) - margin, float(q) + margin) if 0.0 < c < 1.0})
    # Written, so that every pass below sees the same ranges.
    groups = cut_lineage(values.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", cuts, 10000).alias("_cuts")), spark, "quantile_ranges")
    placed = values.join(F.broadcast(groups.select("_g", "_cuts")), "_g").select(
        "_g", "_v", F.size(F.filter("_cuts", lambda c: c <= F.col("_v"))).alias("_b"))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    inside = lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_n"))
    ranges = ranges.join(groups.select("_g", "n"), "_g").withColumn("_targets", _targets(F.col("n"), probs)).select(
        "_g", "_b", "_before", F.filter("_targets", lambda t: inside(t["lo"]) | inside(t["hi"])).alias("_targets"))
    ranges = cut_lineage(ranges.where(F.size("_targets") > 0), spark, "quantile_ranges")
    upto = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = placed.join(F.broadcast(ranges.select("_g", "_b")), ["_g", "_b"]).groupBy("_g", "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = near.withColumn("_upto", F.sum("_c").over(upto)).join(F.broadcast(ranges), ["_g", "_b"])
    end = F.col("_before") + F.col("_upto")
    return groups.select("_g", "n"), ranked.select("_g", "_v", (end - F.col("_c")).alias("_start"), end.alias("_end"), "_targets")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles (position q * (n - 1)), exact, per group.

    Null and NaN values are left out.  The two values around each wanted
    position are picked out of the few near it (see ``values_near_ranks``).
    Returns ``group_cols``, ``n`` and one column per name; without groups
    always one row.
    """
    groups = list(group_cols)
    # As one struct, groups with a null compare like any other.
    group = F.struct(*groups) if groups else F.lit(True)
    clean = df.select(group.alias("_g"), F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats, ranked = values_near_ranks(clean, probs)

    def in_range(rank: Column) -> Column:
        return (rank >= F.col("_start")) & (rank < F.col("_end"))

    hits = ranked.withColumn("_t", F.explode("_targets")).where(in_range(F.col("_t.lo")) | in_range(F.col("_t.hi")))
    picked = hits.groupBy("_g", F.col("_t.qi").alias("qi"), F.col("_t.pos").alias("pos"), F.col("_t.lo").alias("lo")).agg(
        F.max(F.when(in_range(F.col("_t.lo")), F.col("_v"))).alias("vlo"),
        F.max(F.when(in_range(F.col("_t.hi")), F.col("_v"))).alias("vhi"),
    )
    picked = picked.withColumn(
        "q", F.col("vlo") + (F.col("vhi") - F.col("vlo")) * (F.col("pos") - F.col("lo"))
    )
    wide = picked.groupBy("_g").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(name) for i, name in enumerate(names)]
    )
    found = stats.join(wide, "_g", "left")
    if groups:
        return found.select(*[F.col("_g")[g].alias(g) for g in groups], "n", *names)
    # An aggregate over the one row at most, so that an empty table has a row too.
    return found.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *[F.max(name).alias(name) for name in names])
