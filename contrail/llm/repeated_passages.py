"""Substring deduplication: cut passages that occur earlier in the corpus.

All earlier text is the reference, and a document is parsed into factors
against it as in relative Lempel-Ziv coding: the longest stretches in which
every run of 20 words occurs earlier.  Runs that cross from one factor to the
next are looked up as well, so none is missed at a boundary.  The reference is
an index of hashed runs, dealt over the cluster; no task holds a large part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import WordHashes, documents, id_and_bytes, saved, text_groups

WINDOW = 20
#: Words of the hashed runs by which windows are screened; every window has one such run as its least.
SEED_WORDS = 10
#: Bits of the screen that is sent to all tasks, 64 MB at most.  Chance hits only send more windows to the full check.
SCREEN_BITS = 29
MULTIPLIER = 0x9E3779B97F4A7C15

_hashes = WordHashes()


def _run_hashes(words: list[bytes], lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of every run of words, for each length: sums of powers modulo 2^64, mixed."""
    single = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    results = []
    for length in lengths:
        total, done, power, width = None, 0, single, 1
        while width <= length:  # runs of 1, 2, 4... words, joined by the bits of the length
            if length & width:
                part = power[done:]
                factor = np.uint64(pow(MULTIPLIER, done, 1 << 64))
                n = max(len(words) - done - width + 1, 0)
                total = part[:n] * factor if total is None else total[:n] + part[:n] * factor
                done += width
            step = np.uint64(pow(MULTIPLIER, width, 1 << 64))
            power = power[:max(len(power) - width, 0)] + power[width:] * step
            width *= 2
        total = total ^ (total >> np.uint64(32))
        total = total * np.uint64(0xD6E8FEB86659FD93)
        results.append((total ^ (total >> np.uint64(32))).view(np.int64))
    return results


def _least(seeds: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        done += step
    return seeds


def _windows(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window its hash and its screening hash; and the hashes of all runs that may screen."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    seeds, full = _run_hashes(words, (min(SEED_WORDS, window), window))
    return full, _least(seeds, window - min(SEED_WORDS, window) + 1), seeds


def _screen(texts: DataFrame, window: int) -> np.ndarray:
    """Bitmap of the screening hashes that occur at two places or more."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in text_groups(whole, 16_000_000)):
            found = [np.zeros(0, np.int64)]
            for text in batch.column(1):
                _, least, runs = _windows((text.as_py() or b"").split(), window)
                found.append(least[np.flatnonzero(np.diff(least, prepend=~least[:1]))])
                runs = np.sort(runs)
                inside = runs[1:][runs[1:] == runs[:-1]]  # repeated in this document, perhaps close by
                found += [inside, inside]
            seed, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"seed": seed, "n": n.astype(np.int32)})

    place = F.pmod("seed", F.lit(1 << SCREEN_BITS)) + 1  # Spark numbers bitmaps and their bits from 1
    again = texts.mapInArrow(seeds, "seed long, n int").groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    rows = (again.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bitmap = np.zeros(1 << SCREEN_BITS - 3, np.uint8)
    for row in rows:
        bitmap[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _firsts(new: np.ndarray) -> np.ndarray:
    """For each place the last one up to it where ``new`` is true."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``spans`` ([start, stop) in words) of the windows whose words also start earlier.

    Earlier means in a smaller doc_id, or before in the same document.
    Documents without such a window do not appear.  Spans may touch or overlap.
    """
    texts = id_and_bytes(docs)
    bitmap = texts.sparkSession.sparkContext.broadcast(_screen(texts, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        screen = bitmap.value
        for batch in (some for whole in batches for some in text_groups(whole)):
            parts = [(np.zeros(0, np.int64),) * 3]
            for i in pc.sort_indices(batch.column("doc_id")).to_pylist():
                doc_id, text = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                if doc_id is None or not text:
                    continue
                full, least, _ = _windows(text.split(), window)
                place = least & ((1 << SCREEN_BITS) - 1)
                starts = np.flatnonzero(screen[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                parts.append((full[starts], np.full(len(starts), doc_id), starts))
            full, ids, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(full, kind="stable")  # equal windows stay in the order of the corpus
            full, ids, starts = full[order], ids[order], starts[order]
            first = _firsts(np.diff(full, prepend=~full[:1]) != 0)
            known = (ids != ids[first]) | (starts != starts[first])  # repeats that need no further search
            yield pa.RecordBatch.from_pydict({
                "hash": np.where(known, ids, full), "doc_id": ids, "start": starts.astype(np.int32), "known": known})

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = origin = None
        for batch in batches:
            if batch.num_rows:
                full, known, ids, starts = (
                    batch.column(n).to_numpy(zero_copy_only=False) for n in ("hash", "known", "doc_id", "start"))
                new = np.diff(full, prepend=~full[:1]) != 0
                new[1:] |= known[1:] != known[:-1]
                first = _firsts(new)
                first_ids, first_starts = ids[first], starts[first]
                if last == (known[0], full[0]):  # the earliest one came in a batch before
                    first_ids[first == 0], first_starts[first == 0] = origin
                last, origin = (known[-1], full[-1]), (first_ids[-1], first_starts[-1])
                again = (ids != first_ids) | (starts != first_starts)  # a repeated row's window is no repeat of itself
                yield batch.filter(pa.array(again | known)).select(["doc_id", "start"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, starts = (batch.column(n).to_numpy() for n in ("doc_id", "start"))
                new = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(starts, prepend=starts[:1]) > window))
                ends = np.append(new[1:], len(ids)) - 1
                yield pa.RecordBatch.from_pydict({"doc_id": ids[new], "start": starts[new], "stop": starts[ends] + np.int32(window)})

    found = texts.mapInArrow(candidates, "hash long, doc_id long, start int, known boolean")
    found = found.repartition("hash").sortWithinPartitions("hash", "known", "doc_id", "start").mapInArrow(later, "doc_id long, start int")
    found = found.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return (found.mapInArrow(stretches, "doc_id long, start int, stop int")
            .groupBy("doc_id").agg(F.collect_list(F.array("start", "stop")).alias("spans")))


def _covered(n_words: int, spans: list[list[int]]) -> np.ndarray:
    gone = np.zeros(n_words, bool)
    for start, stop in spans:
        gone[start:stop] = True
    return gone


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``factors`` ([start, stop) of cut words) and the ``kept`` words of every row.

    Null and empty texts have no words.  Texts shorter than a window, and rows
    without a doc_id, keep all their words.  Rows that repeat a doc_id with the
    same text are treated alike, as one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in text_groups(whole)):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or b"").split()
                if not spans.is_valid:
                    rows.append((len(words), [], b" ".join(words)))
                    continue
                gone = _covered(len(words), spans.as_py())
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                rows.append((len(words), edges.tolist(), b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], "int64"),
                 pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int64()))), pa.array([r[2] for r in rows], "binary")],
                ["doc_id", "n_words", "factors", "kept"])

    # The spans are hashed by doc_id, so that the long texts need no sorting.
    spans = saved(repeated_windows(docs, window)).hint("shuffle_hash")
    marked = id_and_bytes(docs).join(spans, "doc_id", "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, factors array<array<long>>, kept binary")


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, how many stand in repeated passages, and a digest of the others."""
    removed = F.expr("aggregate(factors, 0L, (n, f) -> n + f[1] - f[0])")
    return cut_repeated_passages(documents(spark, base_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
