"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is split into 32 segments of 2 bits, and the numbers of set bits
per segment place it in a grid.  Two fingerprints that differ in d bits have
counts that differ by d at most in sum (Manhattan distance), so a grid search
within that distance finds every partner; only fingerprints that have a
neighbour in the grid go on to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import documents, free_name, id_and_bytes, saved
from contrail.llm.components import connected_components

SEED = 42
#: Segments of two bits: fine enough that few fingerprints meet by chance, even among billions.
SEGMENTS = 32
#: Hashes whose bits are counted at once, so that very long texts take little memory.
CHUNK = 1 << 16


def text_fingerprint(data: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(x.as_py(), shingle_words) for x in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return id_and_bytes(docs).mapInArrow(of, "doc_id long, fingerprint long")


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _segment_counts(fingerprint: Column) -> Column:
    """The segments' numbers of set bits (0 to 2), each in 2 bits of one long."""
    first = fingerprint.bitwiseAND(_long(0x5555555555555555))
    second = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_long(0x5555555555555555))
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def _grid_cells(counts: Column) -> Column:
    """A point's own grid cell and those one step away; points two steps apart share one."""
    cells = [counts]
    for i in range(0, 2 * SEGMENTS, 2):
        count = F.shiftrightunsigned(counts, i).bitwiseAND(F.lit(3))
        # Flipping the low bit steps between 0 and 1, flipping both between 1 and 2.
        cells += [F.when(count < 2, counts.bitwiseXOR(_long(1 << i))),
                  F.when(count > 0, counts.bitwiseXOR(_long(3 << i)))]
    return F.array_compact(F.array(*cells))


def _one_bit_away(fingerprint: Column) -> Column:
    return F.array(fingerprint, *(fingerprint.bitwiseXOR(_long(1 << i)) for i in range(64)))


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at two or fewer differing bits.

    ``distinct`` has one row per ``fingerprint`` with its ``node`` id.  Groups
    of close fingerprints come as a few links to one of them, not as all pairs:
    two fingerprints differ in at most two bits exactly when some value is at
    most one bit away from both, and at most 65 fingerprints surround a value.
    """
    placed = distinct.select("fingerprint", "node", F.explode(_grid_cells(_segment_counts(F.col("fingerprint")))).alias("cell"))
    crowded = (placed.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
               .where("a < b").select("cell"))
    near = placed.join(crowded, "cell", "left_semi").select("fingerprint", "node").distinct()
    around = near.select("node", F.explode(_one_bit_away(F.col("fingerprint"))).alias("value"))
    return (around.groupBy("value").agg(F.sort_array(F.collect_list("node")).alias("nodes")).where("size(nodes) > 1")
            .select(F.col("nodes")[0].alias("a"), F.explode(F.expr("slice(nodes, 2, size(nodes) - 1)")).alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents are linked at two or fewer differing bits; ``component_id`` is
    the smallest doc_id reachable.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay repeated.  A row without a doc_id
    gets its group's component_id, or null if no row of the group has an id.
    """
    marked = saved(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(link_fingerprints(distinct.where("node IS NOT NULL")))
    distinct = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(distinct, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates.

    A repeated doc_id stays once; rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle_words)
    spare = found.where("doc_id <> component_id").select("doc_id").distinct()
    turn = free_name(docs, "turn")
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    rest = docs.join(spare, "doc_id", "left_anti").withColumn(turn, F.row_number().over(first))
    return rest.where((F.col(turn) == 1) | F.col("doc_id").isNull()).select(*(docs[c] for c in docs.columns))


def run_simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(documents(spark, base_dir), shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
