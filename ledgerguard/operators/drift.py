"""Population drift against saved quantile baselines (PSI and KL divergence).

A baseline of a column is its sorted, distinct quantile edges at 0, 1/bins,
..., 1 (linear interpolation) and the share of fitted values in each bin.
Bins are [e_i, e_i+1), the last one closed.  When current values are checked,
values outside the edges, null or NaN fall in no bin but stay in the
denominator, and both shares are floored at 1e-6 without renormalising, so
an emptied bin still adds to the sum.

Values are binned where they lie: each executor bins its rows against the
small baseline table (one row per model and column) and only per-bin counts
are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import psi_status
from ledgerguard.operators.ordering import exact_quantiles

BASELINE_COLUMNS = ("column_name", "breakpoints", "reference_pct", "n_bins")


def _long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(*group_cols, F.explode(cells).alias("_cell")).select(*group_cols, "_cell.column_name", "_cell.value")


def bin_index(value: Column, edges: Column) -> Column:
    """0-based bin of ``value`` among ``edges``; null outside the edges, for null or NaN."""
    inside = (
        value.isNotNull()
        & ~F.isnan(value)
        & (F.size(edges) > 1)
        & (value >= F.get(edges, 0))
        & (value <= F.get(edges, F.size(edges) - 1))
    )
    idx = F.least(F.size(F.filter(edges, lambda e: e <= value)), F.size(edges) - 1) - 1
    return F.when(inside, idx)


def fit_baselines(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = D.PSI_BINS,
    floor: float = D.PSI_FLOOR,
) -> DataFrame:
    """Fit one baseline per column present in ``df``; null and NaN values are left out."""
    present = [c for c in columns if c in df.columns]
    if not present:
        schema = "column_name string, breakpoints array<double>, reference_pct array<double>, n_bins int"
        return df.sparkSession.createDataFrame([], schema)
    values = _long_values(df, present).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    probs = [i / bins for i in range(bins + 1)]
    names = [f"q{i}" for i in range(bins + 1)]
    q = exact_quantiles(values, "value", probs, names, ["column_name"])
    edges = q.select(
        "column_name", "n", F.array_sort(F.array_distinct(F.array(*[F.col(n) for n in names]))).alias("breakpoints")
    )
    binned = values.join(F.broadcast(edges.select("column_name", "breakpoints")), "column_name").select(
        "column_name", bin_index(F.col("value"), F.col("breakpoints")).alias("bin")
    )
    counts = (
        binned.filter(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .groupBy("column_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "cnt"))).alias("_counts"))
    )
    out = edges.join(counts, "column_name", "left")
    n_bins = F.greatest(F.size("breakpoints") - 1, F.lit(0))
    shares = F.when(
        n_bins > 0,
        F.transform(
            F.sequence(F.lit(0), n_bins - 1),
            lambda i: F.greatest(
                F.coalesce(F.try_element_at(F.col("_counts"), i), F.lit(0)) / F.col("n"), F.lit(float(floor))
            ),
        ),
    ).otherwise(F.array().cast("array<double>"))
    return out.select(
        "column_name", "breakpoints", shares.alias("reference_pct"), n_bins.cast("int").alias("n_bins")
    )


def _with_baselines(rows: DataFrame, base: DataFrame, groups: list[str]) -> DataFrame:
    """Each group row once per baseline.

    The baselines are a small table by construction (one row per model and
    column, at most ``bins + 1`` edges each); they are read once and enter the
    plan as a literal array that every group row expands.
    """

    def doubles(values) -> Column:
        return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>") if values else F.array().cast(
            "array<double>"
        )

    items = [
        F.struct(
            F.lit(r["model_version"]).cast("string").alias("model_version"),
            F.lit(r["column_name"]).cast("string").alias("column_name"),
            doubles(r["breakpoints"] or []).alias("breakpoints"),
            doubles(r["reference_pct"] or []).alias("reference_pct"),
            F.lit(r["n_bins"]).cast("int").alias("n_bins"),
        )
        for r in base.collect()
    ]
    if not items:
        return rows.select(
            F.lit(None).cast("string").alias("model_version"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("array<double>").alias("breakpoints"),
            F.lit(None).cast("array<double>").alias("reference_pct"),
            F.lit(None).cast("int").alias("n_bins"),
            *groups,
            "rows",
        ).limit(0)
    return rows.select(*groups, "rows", F.explode(F.array(*items)).alias("_b")).select(
        "_b.model_version", "_b.column_name", "_b.breakpoints", "_b.reference_pct", "_b.n_bins", *groups, "rows"
    )


def bin_counts(
    current: DataFrame,
    baselines: DataFrame,
    group_cols: Sequence[str] = (),
    value_transform=None,
) -> DataFrame:
    """Per baseline (and group): rows, rows in a bin and the count of every bin.

    ``baselines`` needs ``model_version, column_name, breakpoints,
    reference_pct``; only baselines whose column exists in ``current`` are
    kept.  ``value_transform`` optionally maps (column_name, value) to a new
    value, for what-if checks.
    """
    names = [r["column_name"] for r in baselines.select("column_name").distinct().collect()]
    present = sorted(c for c in names if c in current.columns)
    groups = list(group_cols)
    base = baselines.filter(F.col("column_name").isin(present)) if present else baselines.limit(0)
    base = base.select("model_version", "column_name", "breakpoints", "reference_pct").withColumn(
        "n_bins", F.greatest(F.size("breakpoints") - 1, F.lit(0)).cast("int")
    )
    rows = current.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    frame = _with_baselines(rows, base, groups)
    if not present:
        return frame.withColumn("in_bins", F.lit(0).cast("long")).withColumn(
            "_counts", F.create_map().cast("map<int,bigint>")
        )
    values = _long_values(current, present, groups)
    if value_transform is not None:
        values = values.withColumn("value", value_transform(F.col("column_name"), F.col("value")))
    edges = F.broadcast(base.select("model_version", "column_name", "breakpoints"))
    binned = values.join(edges, "column_name").select(
        *groups, "model_version", "column_name", bin_index(F.col("value"), F.col("breakpoints")).alias("bin")
    ).filter(F.col("bin").isNotNull())
    counts = (
        binned.groupBy(*groups, "model_version", "column_name", "bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .groupBy(*groups, "model_version", "column_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "cnt"))).alias("_counts"),
            F.sum("cnt").alias("in_bins"),
        )
    )
    keys = groups + ["model_version", "column_name"]
    out = frame.join(counts, keys, "left")
    return out.withColumn("in_bins", F.coalesce(F.col("in_bins"), F.lit(0)).cast("long"))


def _sum_over_bins(term) -> Column:
    def share(i):
        c = F.coalesce(F.try_divide(F.try_element_at(F.col("_counts"), i), F.col("rows")), F.lit(0.0))
        return F.greatest(c, F.lit(D.PSI_FLOOR))

    def ref(i):
        return F.greatest(F.get(F.col("reference_pct"), i), F.lit(D.PSI_FLOOR))

    total = F.aggregate(
        F.sequence(F.lit(0), F.col("n_bins") - 1),
        F.lit(0.0),
        lambda acc, i: acc + term(share(i), ref(i)),
    )
    return F.when(F.col("n_bins") > 0, total).otherwise(F.lit(0.0))


def psi_column() -> Column:
    """PSI = sum over bins of (c - r) * ln(c / r); 0 for a baseline with no bins."""
    return _sum_over_bins(lambda c, r: (c - r) * F.log(c / r))


def kl_column() -> Column:
    """KL(current || baseline) = sum over bins of c * ln(c / r); 0 for no bins."""
    return _sum_over_bins(lambda c, r: c * F.log(c / r))


def psi(current: DataFrame, baselines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """PSI of each baseline's column in ``current``, with rows and in-bin rows."""
    counts = bin_counts(current, baselines, group_cols)
    return counts.select(
        *group_cols, "model_version", "column_name", "n_bins", "rows", "in_bins", psi_column().alias("psi")
    )


def kl_divergence(current: DataFrame, baselines: DataFrame) -> DataFrame:
    counts = bin_counts(current, baselines)
    return counts.select("model_version", "column_name", kl_column().alias("kl"))


def production_baselines(baselines: DataFrame, model_runs: DataFrame) -> DataFrame:
    """The saved baselines of the model whose role is 'production'."""
    prod = model_runs.filter(F.col("role") == "production").select("model_version").distinct()
    return baselines.join(F.broadcast(prod), "model_version").dropDuplicates(["model_version", "column_name"])


def drift_report(current: DataFrame, baselines: DataFrame, model_runs: DataFrame) -> DataFrame:
    """PSI and status per monitored column against the production baselines."""
    p = psi(current, production_baselines(baselines, model_runs))
    return p.select("column_name", "n_bins", "psi", psi_status("psi").alias("status"))


def rolling_psi(current: DataFrame, baselines: DataFrame, model_runs: DataFrame, ts: str = "scored_at") -> DataFrame:
    """PSI per (UTC day, column) with each day's rows alone as the current data."""
    daily = current.withColumn("day", F.to_date(ts))
    p = psi(daily, production_baselines(baselines, model_runs), ["day"])
    return p.select("day", "column_name", "rows", "psi", psi_status("psi").alias("status"))


def drift_lead_time(rolling: DataFrame, shift_at: str = "2024-01-21 00:00:00") -> DataFrame:
    """Per column: the first alerting day starting at or after the shift, and hours to its end."""
    shift = F.lit(shift_at).cast("timestamp")
    day_start = F.col("day").cast("timestamp")
    first = rolling.groupBy("column_name").agg(
        F.min(F.when((day_start >= shift) & (F.col("status") == "alert"), F.col("day"))).alias("first_alert_day")
    )
    end = F.col("first_alert_day").cast("timestamp") + F.expr("INTERVAL 24 HOURS")
    hours = (F.unix_micros(end) - F.unix_micros(shift)).cast("double") / F.lit(float(D.MICROS_PER_HOUR))
    return first.select("column_name", "first_alert_day", F.when(F.col("first_alert_day").isNotNull(), hours).alias("lead_time_hours"))


def stress_test(current: DataFrame, baselines: DataFrame, model_runs: DataFrame, factor: float = D.STRESS_FACTOR, column: str = "amount") -> DataFrame:
    """PSI of one column before and after multiplying it by ``factor``; nothing else changes."""
    base = production_baselines(baselines, model_runs).filter(F.col("column_name") == column)
    before = bin_counts(current, base).select("column_name", psi_column().alias("psi_before"))

    def scale(name: Column, v: Column) -> Column:
        return v * F.lit(float(factor))

    after = bin_counts(current, base, value_transform=scale).select("column_name", psi_column().alias("psi_after"))
    out = before.join(after, "column_name")
    return out.select("column_name", "psi_before", "psi_after", psi_status("psi_after").alias("status_after"))


def latest_status(history: DataFrame) -> DataFrame:
    """Newest check per column (ties: the greater PSI) and the number of checks."""
    newest = F.max(F.struct("checked_at", "psi", "status"))
    return history.groupBy("column_name").agg(newest.alias("_n"), F.count(F.lit(1)).alias("checks")).select(
        "column_name", F.col("_n.checked_at").alias("checked_at"), F.col("_n.psi").alias("psi"),
        F.col("_n.status").alias("status"), "checks"
    )
