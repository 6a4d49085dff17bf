"""Benchmark decontamination: find and cut test items that leaked into training texts.

The items' words form a generalised suffix automaton, and every document
streams through it.  A leak is a run of ten words of an item (the length
limit), or a whole item of fewer words (the coverage limit).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.common import documents, free_name, hex_digest, plain_words, saved
from contrail.llm.item_automaton import ItemAutomaton
from contrail.sources.tables import read_table

WINDOW = 10
#: Words in one automaton, about 0.3 GB in each Python worker.  More items are searched in several passes.
AUTOMATON_WORDS = 500_000
#: A document that is covered by leaks beyond this share goes as a whole.
MAX_COVERAGE = 0.5

#: The words that plain_words takes, before they are lower-cased.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LEAKS = ("struct<n_words:long,spans:array<struct<start:long,stop:long,first_char:long,end_char:long>>,"
         "items:array<string>>")


def _pieces(items: DataFrame, window: int, size: int = 5000) -> DataFrame:
    """``item_id`` and words of every item; long ones in pieces that overlap so that no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name.as_py(), words[i:i + size + window - 1]) for name, text in zip(*batch.columns, strict=True)
                    for words in [plain_words(text.as_py())] for i in range(0, max(len(words) - window + 1, 1), size)]
            rows = [(name, b" ".join(words), len(words)) for name, words in rows if words]
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([r[0] for r in rows], "string"),
                                              "words": pa.array([r[1] for r in rows], "binary"),
                                              "n": pa.array([r[2] for r in rows], "int64")})

    chosen = items.select(items["item_id"].cast("string").alias("item_id"), items["text"].cast("binary").alias("text"))
    return chosen.mapInArrow(cut, "item_id string, words binary, n long")


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """One automaton after another, each over a part of the items of bounded size."""
    pieces = saved(_pieces(items, window))
    total = pieces.agg(F.sum("n")).first()[0] or 0
    parts = -(-total // AUTOMATON_WORDS) or 1
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part).collect()
        yield ItemAutomaton([(r.item_id or "", bytes(r.words).split()) for r in rows], window)


def leaks_in(text: str | None, automaton: ItemAutomaton, spans: list, items: list) -> dict:
    """Leaks in one text, joined with those that earlier automata found."""
    words = plain_words(text.encode() if text else b"")
    found: set[str] = set()
    merged: list[list[int]] = []
    codes = np.fromiter((automaton.vocabulary.get(w, -1) for w in words), np.int64, len(words))
    edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
    for start, stop in edges.reshape(-1, 2):  # runs of words that occur in items
        if stop - start >= automaton.shortest:
            automaton.scan(codes[start:stop].tolist(), int(start), merged, found)
    if not merged:
        return {"n_words": len(words), "spans": spans, "items": items}
    places = [m.span() for m in _WORD.finditer(text)]
    joined: list[list[int]] = []
    for start, stop in sorted([*merged, *([s["start"], s["stop"]] for s in spans)]):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(stop, joined[-1][1])
        else:
            joined.append([start, stop])
    return {"n_words": len(words), "items": sorted({*items, *found}), "spans": [
        {"start": a, "stop": b, "first_char": places[a][0], "end_char": places[b - 1][1]} for a, b in joined]}


def mark_leaks(docs: DataFrame, items: DataFrame, carried: list[str], leaks: str = "leaks",
               window: int = WINDOW) -> DataFrame:
    """The ``carried`` columns of each document and ``leaks``: its words, leaked spans and their items.

    ``items`` has ``item_id`` and ``text``.  Null and empty texts have no
    words; an item without words occurs nowhere.
    """
    marked = docs.withColumn(leaks, F.lit(None).cast(LEAKS))
    automata = _automata(items, window)
    automaton = next(automata)
    while automaton:
        following = next(automata, None)
        schema = T.StructType([f for f in marked.schema if following or f.name in (*carried, leaks)])

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton, names=schema.names) -> Iterator[pa.RecordBatch]:
            kind = None
            for batch in batches:
                kind = kind or batch.schema.field(leaks).type
                before = batch.column(leaks).to_pylist()
                found = [leaks_in(text.as_py(), automaton, *((old["spans"], old["items"]) if old else ([], [])))
                         for text, old in zip(batch.column("text"), before, strict=True)]
                columns = [pa.array(found, kind) if n == leaks else batch.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names)

        marked = marked.mapInArrow(search, schema)
        marked = saved(marked) if following else marked
        automaton = following
    return marked


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with leaked spans cut from their texts, and ``n_chars`` counted anew.

    Documents that are mostly leaks go as a whole; all others stay, and those
    without a leak stay as they are.
    """
    leaks = free_name(docs, "leaks")
    marked = mark_leaks(docs, items, docs.columns, leaks)
    hits = F.expr(f"aggregate({leaks}.spans, 0L, (n, s) -> n + s.stop - s.start)")
    rest = marked.where((F.size(f"{leaks}.spans") == 0) | (hits <= MAX_COVERAGE * F.col(f"{leaks}.n_words")))
    cut = F.expr(f"""if(size({leaks}.spans) = 0, text, concat(
        array_join(transform({leaks}.spans, (s, i) -> substring(text, int(coalesce(get({leaks}.spans, i - 1).end_char, 0)) + 1,
            int(s.first_char - coalesce(get({leaks}.spans, i - 1).end_char, 0)))), ''),
        substring(text, int(element_at({leaks}.spans, -1).end_char) + 1)))""")
    changed = {"text": cut} | ({"n_chars": F.when(F.size(f"{leaks}.spans") == 0, F.col("n_chars")).otherwise(
        F.length(cut)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rest.withColumns(changed).select(*docs.columns)


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in windows of benchmark items, and those items."""
    marked = mark_leaks(documents(spark, base_dir).select("doc_id", "text"),
                        read_table(spark, base_dir, "benchmark"), ["doc_id"])
    n_hit = F.expr("aggregate(leaks.spans, 0L, (n, s) -> n + s.stop - s.start)")
    return marked.select("doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                         hex_digest(F.array_join(F.sort_array("leaks.items"), ",")).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))
