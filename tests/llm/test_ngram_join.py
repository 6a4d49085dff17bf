"""N-gram similarity groups against all pairs."""

import random
from itertools import combinations

import pytest

from contrail.llm import ngram_join
from tests.llm.sample import VOCABULARY, table, texts
from tests.llm.test_duplicates import groups


def ngram_set(text, n=5):
    words = [w.lower() if w.isascii() else w for w in (text or "").split()]
    width = min(n, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def edited(words, edits, r):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = r.choice(VOCABULARY) + str(r.randrange(1000))
    return " ".join(words)


def near_copies(size, n_groups=6, seed=3):
    """Groups of one text with up to five changed words, so that many, but not all, of its copies are similar."""
    r = random.Random(seed)
    made = []
    for _ in range(n_groups):
        base = [f"w{r.randrange(5000)}" for _ in range(r.choice((12, 60, 150)))]
        made += [edited(base, r.randrange(6), r) for _ in range(size)]
    return made


@pytest.mark.parametrize("rows,leaders", [(texts(), 16), (near_copies(12), 16), (near_copies(40), 1), (near_copies(40), 3)])
def test_groups_match_all_pairs(spark, monkeypatch, rows, leaders):
    monkeypatch.setattr(ngram_join, "LEADERS", leaders)
    docs = table(spark, rows).repartition(4)
    sets = {i: ngram_set(t) for i, t in enumerate(rows)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    got = ngram_join.similar_documents(docs.union(docs.limit(2))).collect()
    assert len(got) == len(rows) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), expected[i]) for i, s in sets.items()}


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x y"), (4, "A b  c"), (None, None), (5, "")], "doc_id long, text string")
    got = sorted(ngram_join.similar_documents(docs).collect(), key=str)
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str) == sorted(
        [(None, 1, 4), (None, 1, None), (4, 1, 4), (None, 0, None), (5, 0, 5)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).isEmpty()
