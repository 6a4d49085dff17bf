"""Near-duplicates, repeated passages and fuzzy lines against brute force."""

import random
from itertools import combinations

import pytest

from contrail.llm import repeated_passages, simhash_dedup
from contrail.llm.components import connected_components
from tests.llm.sample import table, texts


def groups(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (5, 4)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_near_duplicates_match_all_pairs(spark):
    docs = table(spark)
    rows = simhash_dedup.near_duplicates(docs.union(docs.limit(3)), 3).collect()
    marks = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    expected = groups(marks, [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 2])
    assert len(rows) == docs.count() + 3
    assert all(r.component_id == expected[r.doc_id] for r in rows)
    kept = simhash_dedup.keep_one_per_group(docs.union(docs.limit(3)), 3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_close_fingerprints_are_linked(spark):
    base = 0x8F3A5512C0FFEE11
    marks = [base, base ^ 1, base ^ 7, base ^ (1 << 63) ^ 1, base ^ 0xFF00, 0, (1 << 64) - 1, 3]
    rows = [(m - (1 << 64) if m >> 63 else m, i) for i, m in enumerate(marks)]
    links = simhash_dedup.link_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long")).collect()
    near = [(a, b) for a, b in combinations(range(len(marks)), 2) if (marks[a] ^ marks[b]).bit_count() <= 2]
    assert groups(range(len(marks)), links) == groups(range(len(marks)), near)


def test_repeated_passages_match_brute_force(spark):
    got = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(table(spark)).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        assert got[i].n_words == len(words)
        assert bytes(got[i].kept) == b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert {k for a, b in got[i].factors for k in range(a, b)} == gone


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = table(spark, [text, "before " + text])
    for rows in (docs.union(docs), docs.union(docs).coalesce(1)):
        got = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeated_passages.cut_repeated_passages(rows).collect())
        assert got == [(0, text), (0, text), (1, "before"), (1, "before")]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("run", [lambda d: simhash_dedup.near_duplicates(d),
                                 lambda d: repeated_passages.cut_repeated_passages(d)])
def test_empty_tables(spark, run):
    assert run(table(spark, [])).count() == 0
