"""Ranked lexical search: the best documents for each item, by the terms they share.

No index of the documents is built.  All terms of the items form one
Aho-Corasick automaton, each term guarded by a blank on either side, and every
text streams through it twice: once to count in how many documents each term
occurs, and once to score.  The automaton's outputs lead from terms to items,
and each task keeps only the best documents it has seen for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import LETTERS, documents, id_and_bytes, plain_words, saved
from contrail.sources.tables import read_table

#: Terms in one automaton, about 0.1 GB in each Python worker.  More items are searched in several passes.
AUTOMATON_TERMS = 300_000
#: Scores of documents and items that a task holds at once.
SCORES = 2_000_000
#: Parts in which an item's candidates are first ranked, so that no task sorts those of all tasks.
PARTS = 64
NO_ID = np.iinfo(np.int64).max


class ItemTerms:
    """The terms of some items, and for each term the items that have it."""

    def __init__(self, items: list[list[bytes]]) -> None:
        numbers: dict[bytes, int] = {}
        pairs = sorted((numbers.setdefault(term, len(numbers)), i) for i, terms in enumerate(items) for term in terms)
        self.terms, self.n_items = list(numbers), len(items)
        self.items = np.array([i for _, i in pairs], np.int64)
        self.uses = np.bincount(np.array([t for t, _ in pairs], np.int64), minlength=len(numbers))
        self.first = np.cumsum(self.uses) - self.uses

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def term_counts(batches: Iterator[pa.RecordBatch], automaton: ahocorasick.Automaton) -> Iterator[tuple[int | None, int, Counter]]:
    """doc_id, number of terms and occurrences of the automaton's terms, for every text with terms.

    Bytes are read as single characters, so that texts need no decoding.
    """
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            plain = (text.as_py() or b"").translate(LETTERS)
            n_terms = len(plain.split())
            if n_terms:
                yield doc_id, n_terms, Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} ")))


def document_frequencies(docs: DataFrame, searched: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms in all, and the number of documents that hold each searched term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = total = 0
        holding: Counter = Counter()
        for _, n_terms, counts in term_counts(batches, searched.automaton()):
            n_docs, total = n_docs + 1, total + n_terms
            holding.update(counts.keys())
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *holding], pa.int32()),
                                          pa.array([n_docs, total, *holding.values()], pa.int64())], ["term", "n"])

    sums = {r.term: r.n for r in docs.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(searched.terms))], np.int64)


class BestDocuments:
    """The highest-scoring documents of each item so far; equal scores by ascending doc_id."""

    def __init__(self, n_items: int, limit: int) -> None:
        self.limit, self.least = limit, np.ones(n_items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``docs`` and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        self.item, self.doc = np.concatenate([self.item, item]), np.concatenate([self.doc, docs[row]])
        self.score = np.concatenate([self.score, scores[row, item]])
        order = np.lexsort((self.doc, -self.score, self.item))
        items = self.item[order]
        rank = np.arange(len(order)) - np.searchsorted(items, items)
        last = order[rank == self.limit - 1]
        self.least[self.item[last]] = self.score[last]
        order = order[rank < self.limit]
        self.item, self.doc, self.score = self.item[order], self.doc[order], self.score[order]


def best_documents(docs: DataFrame, searched: ItemTerms, limit: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score``: the best documents of each task for each item."""
    n_docs, total, holding = document_frequencies(docs, searched)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(searched.n_items, limit)
        size = max(1, SCORES // max(searched.n_items, 1))
        ids: list[int] = []
        scores = np.zeros((size, searched.n_items), np.int64)
        for doc_id, n_terms, counts in term_counts(batches, searched.automaton()):
            terms, tf = (np.fromiter(x, np.int64, len(counts)) for x in (counts.keys(), counts.values()))
            length = 50 + 50 * n_terms * n_docs // total
            values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
            uses = searched.uses[terms]
            places = np.arange(uses.sum()) + np.repeat(searched.first[terms] - (np.cumsum(uses) - uses), uses)
            np.add.at(scores[len(ids)], searched.items[places], np.repeat(values, uses))
            ids.append(NO_ID if doc_id is None else doc_id)
            if len(ids) == size:
                best.add(np.array(ids), scores)
                ids = []
                scores[:] = 0
        best.add(np.array(ids, np.int64), scores[:len(ids)])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc, mask=best.doc == NO_ID), pa.array(best.score)],
                                         ["item", "doc_id", "score"])

    return docs.mapInArrow(score, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``limit`` best documents for each item.

    ``items`` has ``item_id`` and ``text``; rows of one item_id are one item.
    Only documents that share a term with an item are listed, equal scores by
    ascending doc_id.  Null and empty texts have no terms, repeated rows count
    and rank as documents of their own, and a document without a doc_id comes
    last among equals.  Very long texts are held one at a time.
    """
    spark = docs.sparkSession
    texts = id_and_bytes(docs)

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(set(plain_words(text))) for text in batch.column("text").to_pylist()]
            yield batch.select(["item_id"]).append_column("terms", pa.array(terms, pa.list_(pa.binary())))

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        distinct_terms, f"item_id {kind}, terms array<binary>")
    found = saved(found.withColumn("n", F.size("terms")).where("n > 0"))
    parts = max(1, -(-(found.agg(F.sum("n")).first()[0] or 0) // AUTOMATON_TERMS))
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in range(parts):
        rows = found.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        terms: dict = {}
        for row in rows:
            terms.setdefault(row.item_id, set()).update(map(bytes, row.terms))
        if not terms:
            continue
        names = spark.createDataFrame(list(enumerate(terms)), f"item long, item_id {kind}")
        best = best_documents(texts, ItemTerms([sorted(t) for t in terms.values()]), limit)
        named = _ranked(best, limit).join(F.broadcast(names), "item")
        ranked = ranked.union(named.select("item_id", "rank", "doc_id", "score"))
    return ranked


def _ranked(best: DataFrame, limit: int) -> DataFrame:
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(PARTS))
    some = best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    return (some.where(F.col("rank") <= limit)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= limit))


def run_lexical_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"), limit=50)
