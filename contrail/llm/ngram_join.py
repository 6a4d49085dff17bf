"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets of n-grams can only be similar enough if they share one of their
first n-grams, in any fixed order.  The order puts rare n-grams first, so few
documents meet by chance.  Those that share one are compared by size, by the
places of the shared n-gram, by a lower bound on the n-grams in which they differ, and last
once by their whole sets.

Near copies of one text meet in all their n-grams.  Instead of all pairs among
them, every document is compared with the first few of each meeting; documents
which that leaves unconnected are then compared with all others they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import WordHashes, documents, id_and_bytes, saved
from contrail.llm.components import connected_components

NGRAM_WORDS = 5
#: Least similarity, in percent.
SIMILARITY = 80
#: Counters of n-gram frequency, shared by all n-grams whose hashes begin alike.
COUNTERS, COUNTER_PARTS = 1 << 23, 64
#: Documents of each meeting with which all others are compared at first.
LEADERS = 3
#: Longs of parity bits kept for each set.
PARITY_LONGS = 8
#: Sets that a task remembers, so as to pass each on once.
REMEMBERED = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def ngram_hashes(text: bytes | None, words: WordHashes, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams of words; a shorter text is one n-gram."""
    codes = np.array([words[w] for w in (text or b"").lower().split()], np.uint64)
    width = min(n, len(codes))
    if not width:
        return codes
    count = len(codes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = _mixed(total * MULTIPLIER + codes[i:i + count])
    total.sort()  # several times faster than np.unique on these
    return total[np.append(True, total[1:] != total[:-1])]


def set_number(hashes: np.ndarray) -> int:
    """A number that equal sets share."""
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def measured_sets(docs: DataFrame) -> DataFrame:
    """For every document its ``node`` (the number of its set), ``n`` (the set's size) and ``parity``.

    ``parity`` has a bit for each range of hashes, set if the number of n-grams in it is odd.  Each
    task adds rows with its ``part`` of the frequency counters.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counters = WordHashes(), np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "node", "n", "parity", "part", "counts"]
        shift = np.uint64(64 - COUNTERS.bit_length() + 1)
        for batch in batches:
            sets = [ngram_hashes(text.as_py(), words) for text in batch.column("text")]
            parity = []
            for hashes in sets:
                np.add.at(counters, (hashes >> shift).view(np.int64), np.uint32(1))  # other types take ten times as long
                odd = np.bincount((hashes % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
                parity.append(np.packbits(odd.astype(bool)).view(np.int64))
            rows = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                pa.array(map(len, sets), pa.int64()), pa.array(parity, pa.list_(pa.int64())), pa.nulls(rows, pa.int32()),
                pa.nulls(rows, pa.binary())], names)
        packed = [zstandard.compress(part.tobytes()) for part in counters.reshape(COUNTER_PARTS, -1)]
        rows = len(packed)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.list_(pa.int64())),
            pa.array(range(rows), pa.int32()), pa.array(packed, pa.binary())], names)

    return id_and_bytes(docs).mapInArrow(
        measure, "doc_id long, node long, n long, parity array<long>, part int, counts binary")


def frequency_levels(counts: DataFrame, mean: float) -> np.ndarray:
    """For every counter how far it is from the ``mean``, in steps that widen with the distance; low ones are rare."""

    def leveled(part: int, total: np.ndarray) -> pa.RecordBatch:
        away = (total - mean) / (1 + np.sqrt(mean))
        levels = np.clip(np.rint(32 + 8 * np.sign(away) * np.log2(1 + np.abs(away))), 0, 255).astype(np.uint8)
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "levels": [levels.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(COUNTERS // COUNTER_PARTS, np.int64)
        for batch in batches:
            for number, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part not in (None, number):
                    yield leveled(part, total)
                    total[:] = 0
                part = number
                total += np.frombuffer(zstandard.decompress(packed), np.uint32)
        if part is not None:
            yield leveled(part, total)

    rows = counts.repartition(COUNTER_PARTS, "part").sortWithinPartitions("part").mapInArrow(add, "part int, levels binary")
    return np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(r.levels, np.uint8) for r in rows.orderBy("part").collect())])


def first_ngrams(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``ngram``, ``node``, ``n`` and ``place``: the n-grams of which similar sets share one, rare ones first.

    ``previous`` is 32 bits of the n-gram at the place before, null at the first place.
    A set may come more than once if several tasks have a copy of it.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, passed = WordHashes(), set()
        shift = np.uint64(64 - COUNTERS.bit_length() + 1)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                hashes = ngram_hashes(text.as_py(), words)
                node = set_number(hashes)
                if len(hashes) and node not in passed:
                    passed.add(node)
                    ordered = np.sort((levels[hashes >> shift].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8)))
                    found.append((node, len(hashes), ordered[:len(hashes) + 1 - -(-SIMILARITY * len(hashes) // 100)]))
            if len(passed) > REMEMBERED:
                passed.clear()
            sizes = [len(x) for _, _, x in found]
            ngrams = np.concatenate([np.zeros(0, np.uint64), *(x for _, _, x in found)]).view(np.int64)
            node, n = (np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1))
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
            previous = pa.array(np.roll(ngrams, 1).astype(np.int32), mask=place == 0)
            yield pa.RecordBatch.from_arrays([pa.array(ngrams), pa.array(node), pa.array(n.astype(np.int32)), pa.array(place.astype(np.int32)), previous],
                                             ["ngram", "node", "n", "place", "previous"])

    return id_and_bytes(docs).mapInArrow(choose, "ngram long, node long, n int, place int, previous int")


def _meetings(firsts: DataFrame) -> DataFrame:
    """The rows of n-grams that several sets have, with the set's ``rank`` among them."""
    same = Window.partitionBy("ngram")
    before = F.lag("node").over(same.orderBy("node"))
    return saved(firsts.withColumns({"least": F.min("node").over(same), "most": F.max("node").over(same), "before": before,
                                     "rank": F.dense_rank().over(same.orderBy("node"))})
                 .where("least < most AND NOT node <=> before").select("ngram", "node", "n", "place", "previous", "rank"))


def _needed(n: Column, m: Column) -> Column:
    """N-grams that similar sets of sizes ``n`` and ``m`` have in common at least."""
    return F.ceil(SIMILARITY * (n + m).cast("long") / (100 + SIMILARITY))


def _differ_little(a: str, b: str) -> Column:
    """Whether the parities that differ, a lower bound on the n-grams that only one set has, leave the similarity possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum(F.bit_count(F.get(f"{a}.parity", F.lit(k)).bitwiseXOR(F.get(f"{b}.parity", F.lit(k)))) for k in range(PARITY_LONGS))
    return apart <= n + m - 2 * _needed(n, m)


def _pairs(x: DataFrame, y: DataFrame, condition: str | Column) -> DataFrame:
    """Pairs (a, b) that share an n-gram, and whose sizes and places of it leave the similarity possible.

    A pair is looked for at the first n-gram that it shares: those before it are not common,
    and meetings right after another common n-gram are left out.
    """
    n, m, i, j = (F.col(c) for c in ("x.n", "y.n", "x.place", "y.place"))
    shared = F.least(n - i, m - j)  # n-grams from it on
    first = (i == 0) | (j == 0) | (F.col("x.previous") != F.col("y.previous"))
    return x.alias("x").join(y.alias("y"), "ngram").where(condition).where(
        first & (100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)) & (shared >= _needed(n, m))).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets that share enough n-grams, each compared once."""
    pairs = saved(pairs)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = saved(sets.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("chosen")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for text in batch.column("text"):
                hashes = ngram_hashes(text.as_py(), words)
                yield pa.RecordBatch.from_pydict({"node": pa.array([set_number(hashes)], pa.int64()), "ngrams": [hashes.tobytes()]})

    texts = id_and_bytes(docs)
    texts = texts.join(chosen.select("chosen").distinct(), texts["doc_id"].eqNullSafe(F.col("chosen")), "left_semi")
    ngrams = saved(texts.mapInArrow(hashed, "node long, ngrams binary")).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    both = (pairs.join(ngrams.select(F.col("node").alias("a"), F.col("ngrams").alias("some")), "a")
            .join(ngrams.select(F.col("node").alias("b"), F.col("ngrams").alias("others")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for some, others in zip(batch.column("some"), batch.column("others"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (some, others))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return saved(both.select("a", "b", "some", "others").mapInArrow(compare, "a long, b long"))


def link_sets(docs: DataFrame, sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """Links (a, b) that connect all sets of sufficient similarity."""
    met = _meetings(first_ngrams(docs, levels))
    marks = sets.where("node IS NOT NULL").groupBy("node").agg(F.first("n").alias("n"), F.first("parity").alias("parity"))
    pairs = _pairs(met, met.where(F.col("rank") <= LEADERS), "x.rank > y.rank")
    pairs = (pairs.join(marks.alias("x"), F.col("a") == F.col("x.node")).join(marks.alias("y"), F.col("b") == F.col("y.node"))
             .where(_differ_little("x", "y")).select("a", "b"))
    links = similar_pairs(pairs, sets, docs)
    late = met.where(F.col("rank") > LEADERS)
    if late.isEmpty():
        return links
    # Sets that no leader has seen together: only those outside their meeting's main group can add a connection.
    late = late.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    late = saved(late.join(marks.select("node", "parity"), "node"))
    main = late.groupBy("ngram", "component").count().groupBy("ngram").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    late = late.join(main.where("groups > 1"), "ngram")
    apart = F.expr("x.component <> y.component AND (y.component = y.main OR x.node < y.node)") & _differ_little("x", "y")
    return links.union(similar_pairs(_pairs(late.where("component <> main"), late, apart), sets, docs))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id reachable over documents whose
    sets of n-grams overlap by at least 80 percent of their union.  Null and empty
    texts have no n-grams and are linked with nothing.  Repeated rows stay
    repeated; a row without a doc_id gets its group's component_id, or null if no row of the
    group has an id.  Very long texts are held one at a time.
    """
    measured = saved(measured_sets(docs))
    sets = measured.where("part IS NULL").select("doc_id", "node", "n", "parity")
    total = sets.agg(F.sum("n")).first()[0] or 0
    levels = frequency_levels(measured.where("part IS NOT NULL").select("part", "counts"), total / COUNTERS)
    links = link_sets(docs, sets, levels)
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = saved(nodes.join(connected_components(links), "node", "left").select("node", "first", F.coalesce("component", "node").alias("component")))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(nodes.join(smallest, "component").select("node", "component_id"))
    return sets.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def run_ngram_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of 5-word shingles and group of near-duplicates of every document."""
    return similar_documents(documents(spark, base_dir))
