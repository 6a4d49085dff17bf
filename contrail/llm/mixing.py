"""Mix documents of several sources so that each source gets its share of the words.

Documents may belong to several sources.  They are summed up by membership
pattern, and a minimum-cost flow routes each source's quota of words through
the patterns: a first use of the words is free, every repetition costs more
than the one before.  Seeded draws then decide which documents fill a
pattern's amount.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import WORD, documents, free_name, saved

#: Weights dealt to the sources in order, and words of the mix per word of the documents.
WEIGHTS, SHARE = (3, 1, 2), 1.5
MAX_REPEATS, SEED = 2, 17
#: Membership patterns that the driver takes; they are the sources' combinations, not documents.
MAX_PATTERNS = 100_000
#: Parts of a pattern whose documents are ordered separately.
PARTS_LOG2 = 12


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share=SHARE, repeats=MAX_REPEATS) -> dict:
    """Words wanted of each source: by weight, up to ``repeats`` times its size; the excess goes to the others."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(names):
        unit = left / sum(weight[x] for x in names if x not in targets)
        full = [x for x in names if x not in targets and weight[x] * unit > repeats * sizes[x]]
        if not full:
            return targets | {x: weight[x] * unit for x in names if x not in targets}
        targets |= {x: float(repeats * sizes[x]) for x in full}
        left = max(0.0, share * sum(sizes.values()) - sum(targets.values()))
    return targets


def route_quotas(patterns: dict[tuple, int], quotas: dict[str | None, int], repeats=MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern: a flow of greatest amount and, among those, least cost."""
    taken = dict.fromkeys(patterns, 0)
    sent: dict[tuple, int] = defaultdict(int)  # by source and pattern
    by_source = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            by_source[source].append(pattern)
    for source, quota in quotas.items():
        while quota:
            # Cheapest way from the source to room in a pattern; it may push another source's words elsewhere.
            best, came = {source: 0}, {}
            queue, ends = deque([source]), []
            while queue:
                at = queue.popleft()
                for pattern in by_source[at]:
                    if pattern in came:
                        continue
                    came[pattern] = at
                    if taken[pattern] < repeats * patterns[pattern]:
                        ends.append(pattern)
                    for other in pattern:
                        if other not in best and sent[other, pattern]:
                            best[other] = pattern
                            queue.append(other)
            if not ends:
                break
            end = min(ends, key=lambda p: taken[p] // patterns[p])
            size = patterns[end]
            path, amount, pattern = [], min(quota, size - taken[end] % size), end
            while True:
                at = came[pattern]
                path.append((at, pattern))
                if at == source:
                    break
                amount = min(amount, sent[at, best[at]])
                path.append((at, best[at], "back"))
                pattern = best[at]
            for step in path:
                sent[step[:2]] += -amount if len(step) == 3 else amount
            taken[end] += amount
            quota -= amount
    return taken


def _draw(seed: int) -> Column:
    """Place of a document in its pattern's order, from its id and text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1))


def _sizes(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    return docs.select(
        "doc_id", F.array_sort(F.array_distinct(sources)).alias("sources"), _draw(seed).alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def plan_mix(sized: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict, dict]:
    """How often to take the documents of each pattern; sizes and targets by source.

    The table has one row per pattern: all its documents are taken ``passes``
    times, and those that draw ``last_draw`` or less once more.
    """
    rows = sized.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; group small sources first")
    patterns = {tuple(r.sources): r["size"] for r in rows}
    sizes: dict = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] += size
    targets = source_targets(sizes)
    taken = route_quotas({p: n for p, n in patterns.items() if n}, {s: round(t) for s, t in targets.items()})
    plan = sized.sparkSession.createDataFrame(
        [(list(p), taken.get(p, 0) // max(n, 1), taken.get(p, 0) % max(n, 1)) for p, n in patterns.items()],
        "sources array<string>, passes long, rest long")
    # Documents in the order of their draws: sums by part of the range of draws, then inside each part.
    part = F.shiftright("draw", 63 - PARTS_LOG2)
    placed = sized.join(F.broadcast(plan), "sources").where("rest > 0").withColumn("part", part)
    parts = placed.groupBy("sources", "part").agg(F.sum("size").alias("in_part")).withColumn(
        "before", F.sum("in_part").over(Window.partitionBy("sources").orderBy("part")) - F.col("in_part"))
    inside = Window.partitionBy("sources", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.join(parts, ["sources", "part"]).withColumn("upto", F.col("before") + F.sum("size").over(inside))
    last = reached.where("upto - size / 2 <= rest").groupBy("sources").agg(F.max("draw").alias("last_draw"))
    plan = plan.join(last, "sources", "left").select("sources", "passes", F.coalesce("last_draw", F.lit(-1)).alias("last_draw"))
    return plan, dict(sizes), targets


def _copies() -> Column:
    return F.col("passes") + (F.col("draw") <= F.col("last_draw")).cast("long")


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` as mixed: rows left out, once or repeated, as often as the mix takes them.

    Rows without a source form a source of their own.  Documents without words
    take no room and come as often as their source's others.
    """
    row = free_name(docs, "document")
    sized = _sizes(docs, F.array("source"), seed)
    plan, _, _ = plan_mix(saved(sized), seed)
    drawn = docs.select(F.struct("*").alias(row), F.array("source").alias("sources"), _draw(seed).alias("draw"))
    return (drawn.join(F.broadcast(saved(plan)), "sources")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), _copies()))).where("copy > 0").select(f"{row}.*"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sized = saved(_sizes(documents(spark, base_dir), F.array("source"), SEED))
    plan, sizes, targets = plan_mix(sized)
    of_source = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                      "sources array<string>, source_size long, target double")
    return (sized.join(F.broadcast(saved(plan)), "sources").join(F.broadcast(of_source), "sources")
            .select("doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken")))
