"""Delay history and airport traffic statistics.

Everything here starts from one aggregation of the flight rows per directed
route (row count and delay sum).  The per-origin history, the per-airport
counts, the top-N airports and the capped congestion counts are all derived
from that route table, which has one row per route rather than per flight, so
the flight rows are aggregated once and the rest is small work.  Aggregation
is partial on the map side, so a hub airport holding a large share of all
flights is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import stable

OTHER = "other"
TOP_N = 30


def route_totals(rows: DataFrame, delay: str = "d", origin: str = "origin",
                 dest: str = "dest", cap_flag: str | None = None) -> DataFrame:
    """One row per (origin, dest): ``n`` rows and ``sum_d`` delay minutes, and
    with ``cap_flag`` also ``n_cap``, the rows whose flag is true."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(delay).alias("sum_d")]
    if cap_flag:
        aggs.append(F.count_if(F.col(cap_flag)).alias("n_cap"))
    return rows.groupBy(F.col(origin).alias("origin"), F.col(dest).alias("dest")).agg(*aggs)


def origin_history(totals: DataFrame, out: str = "hist_origin_delay") -> DataFrame:
    """Mean delay per origin: ``origin, flights, <out>``."""
    return (totals.groupBy("origin")
            .agg(F.sum("n").alias("flights"), F.sum("sum_d").alias("sum_d"))
            .select("origin", "flights", (F.col("sum_d") / F.col("flights")).alias(out)))


def route_history(totals: DataFrame, out: str = "hist_route_delay") -> DataFrame:
    """Mean delay per directed route: ``origin, dest, flights, <out>``."""
    return totals.select("origin", "dest", F.col("n").alias("flights"),
                         (F.col("sum_d") / F.col("n")).alias(out))


def airport_counts(totals: DataFrame, role: str) -> DataFrame:
    """Rows per airport in ``role`` ('origin' or 'dest'): ``airport, flights``."""
    return (totals.groupBy(F.col(role).alias("airport"))
            .agg(F.sum("n").alias("flights")))


def top_airports(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` busiest airports of a count table, rank 1 for the busiest.

    Ties are broken by code ascending.  ``orderBy(...).limit(n)`` plans as a
    per-partition top-n followed by a merge, so no task ever holds more than
    ``n`` rows per partition; the result has at most ``n`` rows, which makes
    it safe to broadcast.
    """
    top = counts.orderBy(F.desc("flights"), F.asc("airport")).limit(n)
    # The window runs over at most n rows.
    w = Window.orderBy(F.desc("flights"), F.asc("airport"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def capped_congestion(counts: DataFrame, top: DataFrame, other: str = OTHER) -> DataFrame:
    """Rows per capped airport: the top airports keep their counts and every
    other airport is pooled as ``other``.  An airport really named ``other``
    merges with the pool.  At most ``len(top) + 1`` rows."""
    kept = top.select("airport", "flights")
    pooled = (counts.join(F.broadcast(top.select("airport")), "airport", "left_anti")
              .agg(F.sum("flights").alias("flights"))
              .filter(F.col("flights").isNotNull())
              .select(F.lit(other).alias("airport"), "flights"))
    return (kept.unionByName(pooled).groupBy("airport")
            .agg(F.sum("flights").alias("congestion")))


def cap_column(df: DataFrame, col: str, top: DataFrame, out: str | None = None,
               other: str = OTHER) -> DataFrame:
    """Rewrite ``col`` to ``other`` unless it is one of the top airports.

    ``top`` has at most a fixed number of rows, so it is broadcast.
    """
    out = out or col
    keep = F.broadcast(top.select(F.col("airport").alias("__cap_key"),
                                  F.lit(True).alias("__cap_hit")))
    joined = df.join(keep, F.col(col) == F.col("__cap_key"), "left")
    return (joined.withColumn(out, F.when(F.col("__cap_hit"), F.col(col)).otherwise(F.lit(other)))
            .drop("__cap_key", "__cap_hit"))


def attach_congestion(df: DataFrame, capped_col: str, congestion: DataFrame,
                      out: str) -> DataFrame:
    """Attach the capped-airport count of ``capped_col`` as ``out`` (0 when absent)."""
    small = F.broadcast(congestion.select(F.col("airport").alias("__cg_key"),
                                          F.col("congestion").alias(out)))
    return (df.join(small, F.col(capped_col) == F.col("__cg_key"), "left")
            .drop("__cg_key")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint"))))


def attach_history(df: DataFrame, origin_hist: DataFrame, route_hist: DataFrame,
                   default: float = 0.0) -> DataFrame:
    """Attach ``hist_origin_delay`` and ``hist_route_delay`` by raw airports.

    Unknown keys get ``default``, with no fallback from route to origin.  No
    broadcast hint: stored statistics tables are broadcast while their size is
    under the session's limit, and otherwise joined by sort-merge with skewed
    partitions split.
    """
    o = origin_hist.select(F.col("origin").alias("__ho"), "hist_origin_delay")
    r = route_hist.select(F.col("origin").alias("__hro"), F.col("dest").alias("__hrd"),
                          "hist_route_delay")
    out = (df.join(o, F.col("origin") == F.col("__ho"), "left")
           .join(r, (F.col("origin") == F.col("__hro")) & (F.col("dest") == F.col("__hrd")), "left")
           .drop("__ho", "__hro", "__hrd"))
    return out.withColumns({
        "hist_origin_delay": F.coalesce(F.col("hist_origin_delay"), F.lit(default)),
        "hist_route_delay": F.coalesce(F.col("hist_route_delay"), F.lit(default)),
    })


class DelayStatistics:
    """The lookup tables learned from past flights: history means, the
    top-N airports per role and the capped congestion counts.

    ``history_rows`` feed the means; ``cap_rows`` feed the caps and
    congestion (the same rows unless a job says otherwise).  Both need
    ``origin``, ``dest`` and the zero-filled delay ``d``.  When the cap rows
    are a subset of the history rows, ``cap_flag`` names a boolean column of
    the history rows marking them, and one aggregation serves both.
    """

    def __init__(self, history_rows: DataFrame, cap_rows: DataFrame | None = None,
                 top_n: int = TOP_N, cap_flag: str | None = None):
        # The route table feeds every lookup below; stored once, the flight rows
        # are scanned and aggregated a single time rather than once per derived
        # table, and the joins are planned by the lookups' real sizes.
        self.totals = stable(route_totals(history_rows, cap_flag=cap_flag))
        if cap_flag:
            cap_totals = (self.totals.filter(F.col("n_cap") > 0)
                          .select("origin", "dest", F.col("n_cap").alias("n"), "sum_d"))
        else:
            cap_totals = self.totals if cap_rows is None else stable(route_totals(cap_rows))
        self.cap_totals = cap_totals
        self.origin_history = stable(origin_history(self.totals))
        self.route_history = route_history(self.totals)
        self.origin_counts = (self.origin_history.select(F.col("origin").alias("airport"), "flights")
                              if cap_rows is None and not cap_flag else airport_counts(cap_totals, "origin"))
        self.dest_counts = airport_counts(cap_totals, "dest")
        self.top_origins = top_airports(self.origin_counts, top_n)
        self.top_dests = top_airports(self.dest_counts, top_n)
        self.origin_congestion = capped_congestion(self.origin_counts, self.top_origins)
        self.dest_congestion = capped_congestion(self.dest_counts, self.top_dests)

    def attach_history(self, df: DataFrame, default: float = 0.0) -> DataFrame:
        return attach_history(df, self.origin_history, self.route_history, default)

    def cap(self, df: DataFrame, origin_out: str = "origin", dest_out: str = "dest") -> DataFrame:
        df = cap_column(df, "origin", self.top_origins, origin_out)
        return cap_column(df, "dest", self.top_dests, dest_out)

    def attach_congestion(self, df: DataFrame, origin_col: str = "origin",
                          dest_col: str = "dest") -> DataFrame:
        df = attach_congestion(df, origin_col, self.origin_congestion, "origin_congestion")
        return attach_congestion(df, dest_col, self.dest_congestion, "dest_congestion")
