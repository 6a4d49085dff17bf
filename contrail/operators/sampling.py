"""Repeatable sampling, splitting and class balancing.

Random draws come from a hash of the row's own content (or a key), a seed and
a salt, so the same input gives the same rows however the data is
partitioned, and no step needs a global sort or a driver-side list.  Each use
has its own salt, so a 20 % sample is not correlated with a 70/30 split.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 40)


def uniform(seed: int, salt: str, cols: list[str | Column]) -> Column:
    """A number in [0, 1) drawn from the hash of ``cols``, ``seed`` and ``salt``."""
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    return F.pmod(h, F.lit(1 << 40)) / F.lit(_SCALE)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def _key_cols(df: DataFrame, key: list[str] | None) -> list[str]:
    return key if key else df.columns


def dev_sample(df: DataFrame, fraction: float = 0.2, seed: int = 42,
               key: list[str] | None = None, method: str = "hash") -> DataFrame:
    """Keep about ``fraction`` of the rows, the same rows on every run.

    Exact repeats of a row share its draw, so they are kept or left together.
    ``method='random'`` uses ``randomSplit`` instead, which depends on the
    partitioning.
    """
    if method == "random":
        return df.randomSplit([fraction, 1.0 - fraction], seed)[0]
    return df.filter(uniform(seed, "sample", _key_cols(df, key)) < F.lit(fraction))


def hash_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 42, key: list[str] | None = None,
               names=("train", "test"), out: str = "split") -> DataFrame:
    """Label every row with one split name; shares follow ``weights``."""
    total = float(sum(weights))
    u = uniform(seed, "split", _key_cols(df, key))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for name, b in zip(names, bounds):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = expr.otherwise(F.lit(names[len(bounds)])) if expr is not None else F.lit(names[0])
    return df.withColumn(out, expr)


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """(rows of class 0, rows of class 1): one small aggregate action."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("c0"),
                 F.count_if(F.col(label) == 1).alias("c1")).first()
    return int(row["c0"]), int(row["c1"])


def minority_and_ratio(df: DataFrame, label: str) -> tuple[int, float]:
    """The minority class (0 on equal counts) and majority/minority ratio.

    Raises ``ValueError`` when a class is absent, since nothing can be
    resampled to balance it.
    """
    c0, c1 = class_counts(df, label)
    if c0 == 0 or c1 == 0:
        raise ValueError(f"cannot balance classes: class 0 has {c0} rows, class 1 has {c1}")
    minority = 1 if c1 < c0 else 0
    return minority, max(c0, c1) / min(c0, c1)


def _poisson(u: Column, mean: float) -> Column:
    """A Poisson draw of the given mean from ``u``, uniform in [0, 1)."""
    spread = 10 * math.sqrt(mean) + 20
    first = max(0, int(mean - spread))
    weights = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(first, int(mean + spread))]
    bounds = F.lit(list(itertools.accumulate(weights)))
    return F.size(F.filter(bounds, lambda bound: bound <= u)) + first


def oversample_minority(train: DataFrame, label: str = "delayed", seed: int = 42,
                        key: list[str] | None = None, method: str = "hash",
                        balance: tuple[int, float] | None = None) -> DataFrame:
    """Draw minority-class rows with replacement until they match the majority.

    ``hash``: each minority row is drawn a Poisson-distributed number of times,
    so some rows are left out and others recur, as in a bootstrap sample.  The
    draws that miss the majority's count, or exceed it, are then added or
    taken back at random.  All numbers come from hashes of the rows, so they do not
    depend on partitioning and need no shuffle.  ``random``: Spark's own
    sampling with replacement at fraction ``ratio``, whose draws depend on the
    partitioning.  ``balance`` passes an already computed (minority, ratio)
    and saves a counting pass.
    """
    minority, ratio = balance or minority_and_ratio(train, label)
    rows = train.filter(F.col(label) == minority)
    if method == "random":
        return rows.sample(withReplacement=True, fraction=ratio, seed=seed)
    cols = _key_cols(rows, key)
    draws = _poisson(uniform(seed, "oversample", cols), ratio)
    n, drawn = rows.agg(F.count("*"), F.sum(draws)).first()
    missing = n * ratio - drawn
    if missing > 0:
        draws += _poisson(uniform(seed, "oversample more", cols), missing / n)
    number, spare = free_name(rows, "draw"), uniform(seed, "oversample fewer", [*cols, F.col(free_name(rows, "draw"))])
    drawn_rows = rows.withColumn(number, F.explode(F.sequence(F.lit(0), draws))).where(F.col(number) > 0)
    if missing < 0:
        drawn_rows = drawn_rows.where(spare >= -missing / drawn)
    return drawn_rows.drop(number)


def balance_classes(train: DataFrame, label: str = "delayed", seed: int = 42,
                    key: list[str] | None = None, method: str = "hash") -> DataFrame:
    """All majority-class rows once plus the oversampled minority rows."""
    balance = minority_and_ratio(train, label)
    majority_rows = train.filter(F.col(label) != balance[0])
    return majority_rows.unionByName(oversample_minority(train, label, seed, key, method, balance))
