"""Token files and source mixing."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import mixing, rans, token_files, token_ids
from tests.llm.sample import table, texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("n,lanes", [(0, 4), (1, 4), (1000, 1), (5003, 64)])
def test_coding_round_trip_from_every_checkpoint(n, lanes):
    symbols = np.random.default_rng(n).zipf(1.5, n).clip(max=3000)
    table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=2))
    words, places, states = rans.encode(symbols, table, lanes, 8)
    for i, (place, state) in enumerate(zip(places, states, strict=True)):
        rest = symbols[i * 8 * lanes:]
        assert (rans.decode(words[place:], state, len(rest), table) == rest).all()


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_token_files_give_back_every_id(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(table(spark), folder, TOKENIZER)
    pieces = sorted(token_files.read_token_ids(spark, folder).collect(), key=lambda r: (r.doc_id, r.skipped))
    digests = {r.doc_id: r for r in token_files.token_digests(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(p.value) for p in pieces if p.doc_id == i) == ids
        assert tuple(digests[i]) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_special_tokens_in_texts_are_single_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    made = ["one<|endoftext|>two", "a  <|endoftext|> b\n<|endoftext|>\n\nc", "<|endoftext|><|endoftext|>é", "end. \n<|endoftext|>"]
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in made]
    assert all(tokenizer.token_to_id("<|endoftext|>") in x for x in ids)
    assert [np.frombuffer(x, "<u4").tolist() for x in token_ids.word_store(TOKENIZER).encode(made)] == ids


def test_targets_stop_at_twice_the_size():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 50})
    assert targets == pytest.approx({"a": 200, "b": 1425, None: 100})


def test_flow_moves_shared_documents_to_the_source_that_needs_them():
    patterns = {("a",): 100, ("a", "b"): 100}
    assert mixing.route_quotas(patterns, {"a": 100, "b": 100}) == {("a",): 100, ("a", "b"): 100}
    assert sum(mixing.route_quotas(patterns, {"a": 300, "b": 100}).values()) == 400


def test_mix_reaches_targets_and_repeats_rows_as_counted(spark):
    docs = table(spark, [" ".join(["w"] * (5 + i % 7)) for i in range(400)] + [None, ""])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter(r.doc_id for r in mixed.collect())
    assert taken == Counter(r.doc_id for r in mixing.mix_documents(docs.repartition(7)).collect())
    assert max(taken.values()) <= 2
    sizes, words = Counter(), Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
        words[r.source] += taken[r.doc_id] * len((r.text or "").split())
    for source, target in mixing.source_targets(sizes).items():
        assert abs(words[source] - target) <= 6
    assert mixing.mix_documents(docs.limit(0)).count() == 0
