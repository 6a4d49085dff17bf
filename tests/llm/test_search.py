"""Ranked lexical search against a scorer that reads every document for every item."""

import math
import re
from collections import Counter

import pytest

from contrail.llm import lexical_search
from tests.llm.sample import table, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "The quiet RIVER, the river; größer"), (2, "no such-word a1b"), (3, None), (4, "..."), (5, "été 数据 stone"),
         (2, "green"), (7, "zzz"), (None, "night")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, limit):
    """``docs`` and ``items`` are lists of (id, text)."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, words in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            scored += [(-score, doc)] if score > 0 else []
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:limit], 1)}
    return rows


@pytest.mark.parametrize("limit,terms_each", [(50, 300_000), (5, 300_000), (5, 3)])
def test_search_matches_a_full_scan(spark, monkeypatch, limit, terms_each):
    monkeypatch.setattr(lexical_search, "AUTOMATON_TERMS", terms_each)
    monkeypatch.setattr(lexical_search, "SCORES", 40)
    docs = table(spark).repartition(5)
    items = spark.createDataFrame([(i, t, 0.5) for i, t in ITEMS], "item_id long, text string, score double")
    got = lexical_search.search(docs, items, limit)
    assert {tuple(r) for r in got.collect()} == expected(list(enumerate(texts())), ITEMS, limit)


def test_search_over_empty_tables(spark):
    docs, items = table(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).isEmpty()
    assert lexical_search.search(docs, items.limit(0)).isEmpty()


def test_equal_documents_rank_by_id(spark):
    rows = [("same words",)] * 4 + [("other",)] * 9
    found = lexical_search.search(table(spark, [t for t, in rows]), spark.createDataFrame([("x", "Same")], "item_id string, text string"), 3)
    assert [(r.item_id, r["rank"], r.doc_id) for r in found.orderBy("rank").collect()] == [("x", 1, 0), ("x", 2, 1), ("x", 3, 2)]
