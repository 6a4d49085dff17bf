"""Token ids of a corpus as entropy-coded files.

A folder of token files holds two Parquet tables.  ``frequencies`` is the
static table that all blocks share.  ``blocks`` has about a million tokens a
row, coded independently of all other blocks: the coder's words, checkpoints
from which decoding can start, a checksum, and which documents the tokens
belong to.  Documents stand in ascending doc_id order; shards number the parts
that were written in parallel.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import documents, id_and_bytes, saved, shared_folder, text_groups
from contrail.llm.rans import FrequencyTable, decode, encode
from contrail.llm.token_ids import word_store

BLOCK_TOKENS = 1 << 20
LANES, CHECKPOINT_STEPS = 4096, 128
#: Token that follows every document.
END_ID = 0

BLOCKS = ("shard int, first long, n_tokens long, doc_ids array<long>, starts array<long>, sizes array<long>, "
          "places array<long>, states binary, words binary, crc32 long")


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, a compressed array of unsigned 32-bit ids with END_ID last.

    ``tokenizer_path`` must exist on every executor.  Null texts count as empty.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, pack = word_store(tokenizer_path), zstandard.ZstdCompressor(level=1)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for some in text_groups(batch):
                texts = [(x or b"").decode(errors="replace") for x in some.column(1).to_pylist()]
                ids = [_packed(np.frombuffer(x + end, "<u4"), pack) for x in store.encode(texts)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, "binary")], ["doc_id", "ids"])

    return id_and_bytes(docs).mapInArrow(of, "doc_id long, ids binary")


def _packed(ids: np.ndarray, pack: zstandard.ZstdCompressor) -> bytes:
    """Ids in two bytes each where all fit, which the first byte tells."""
    width = 2 if ids.max() < 1 << 16 else 4
    return bytes([width]) + pack.compress(ids.astype(f"<u{width}").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), f"<u{data[0]}")


def count_tokens(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; as many numbers as the vocabulary has, whatever the corpus."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for data in batch.column(0):
                found = np.bincount(_unpacked(data.as_py()), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    rows = tokens.select("ids").mapInArrow(of, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(rows["id"].astype("int64"), rows["n"].astype("float64"))


def _block(shard: int, first: int, docs: list[tuple], table: FrequencyTable) -> dict:
    ids = np.concatenate([d[2] for d in docs])
    words, places, states = encode(ids, table, min(LANES, max(1, len(ids) // 64)), CHECKPOINT_STEPS)
    return {"shard": shard, "first": first, "n_tokens": len(ids), "doc_ids": [d[0] for d in docs],
            "starts": [d[1] for d in docs], "sizes": [len(d[2]) for d in docs], "places": places.tolist(),
            "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(),
            "crc32": zlib.crc32(ids.astype("<u4"))}


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Encode all texts into ``folder``, in ascending doc_id order (nulls first).

    Repeated rows are written as often as they occur; an empty table gives no blocks.
    """
    spark = docs.sparkSession
    tokens = saved(tokenize(docs, tokenizer_path))
    table = FrequencyTable.from_counts(count_tokens(tokens))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(table.frequency)] or [], "id long, frequency long").coalesce(
        1).write.parquet(f"{folder}/frequencies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, start, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def row(docs: list[tuple]) -> pa.RecordBatch:
            kinds = {"shard": "int32", "states": "binary", "words": "binary"} | dict.fromkeys(
                ("doc_ids", "starts", "sizes", "places"), pa.list_(pa.int64()))
            found = _block(shard, first, docs, table)
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, "int64")) for k, v in found.items()], list(found))

        for batch in batches:
            for doc_id, data in zip(*batch.columns, strict=True):
                ids, at = _unpacked(data.as_py()), 0
                while at < len(ids):
                    some = ids[at:at + BLOCK_TOKENS - size]
                    held.append((doc_id.as_py(), start, some))
                    at, size = at + len(some), size + len(some)
                    if size == BLOCK_TOKENS:
                        yield row(held)
                        first, held, size = first + size, [], 0
                start += len(ids)
        if held:
            yield row(held)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, BLOCKS).write.parquet(f"{folder}/blocks")


def _read(spark: SparkSession, folder: str, of_piece: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """A row for each document's tokens in each block, with ``value`` made of them.

    ``start`` is the number of tokens before the document, ``skipped`` those of the document in earlier blocks.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per shard, so that one task can sum them up.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    frequencies = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()["frequency"].to_numpy()
    table = FrequencyTable.from_frequencies(frequencies)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                words = np.frombuffer(block["words"], "<u4")
                states = np.frombuffer(block["states"], "<u8").reshape(len(block["places"]), -1)
                step = CHECKPOINT_STEPS * states.shape[1]
                ids = np.concatenate([decode(words[place:], state, min(step, block["n_tokens"] - k * step), table)
                                      for k, (place, state) in enumerate(zip(block["places"], states, strict=True))])
                if zlib.crc32(ids.astype("<u4")) != block["crc32"]:
                    raise ValueError(f"block {block['first']} of shard {block['shard']} is damaged")
                ends = np.cumsum(block["sizes"])
                pieces = np.split(ids, ends[:-1])
                begun = block["first"] + ends - block["sizes"] - np.array(block["starts"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], "int64"), "start": np.array(block["starts"]) + block["base"],
                    "skipped": begun, "n_tokens": pa.array(block["sizes"], "int64"),
                    "value": pa.array([of_piece(x) for x in pieces], kind)})

    spark_kind = {"int64": "long", "binary": "binary"}[kind]
    return blocks.join(F.broadcast(shards), "shard").mapInArrow(
        of, f"doc_id long, start long, skipped long, n_tokens long, value {spark_kind}")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``skipped``, ``n_tokens`` and ``value``, the ids as little-endian 32-bit integers.

    A document that spans several blocks has a row for each.
    """
    return _read(spark, folder, lambda ids: ids.astype("<u4").tobytes(), "binary")


def joined_crc32(first: int, second: int, second_bytes: int) -> int:
    """Checksum of two byte strings in a row, from the checksum of each."""

    def times(a: int, b: int) -> int:  # polynomials over GF(2) with the highest power in the lowest bit
        product = 0
        while a:
            if a >> 31:
                product ^= b
            a, b = a << 1 & 0xFFFFFFFF, b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    shift, power = 1 << 31, 1 << 23  # x^0 and x^8
    while second_bytes:
        if second_bytes & 1:
            shift = times(shift, power)
        power, second_bytes = times(power, power), second_bytes >> 1
    return times(shift, first) ^ second


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, from the files."""
    pieces = saved(_read(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4")), "int64"))
    split = pieces.where("skipped > 0").select("start").distinct()

    @F.udf("long")
    def whole(parts: list) -> int:
        crc = 0
        for part in parts:
            crc = joined_crc32(crc, part.value, 4 * part.n_tokens)
        return crc

    # Few documents span blocks, and each has a piece for every million tokens.
    merged = pieces.join(split, "start").groupBy("doc_id", "start").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("skipped", "n_tokens", "value"))).alias("parts"))
    single = pieces.join(split, "start", "left_anti")
    return (single.select("doc_id", "start", "n_tokens", F.col("value").alias("ids_crc32"))
            .union(merged.select("doc_id", "start", "n_tokens", whole("parts"))))


def encode_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files into the shared folder, and return what they hold of each document.

    The tokenizer defaults to the byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{shared_folder(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, folder, path)
    return token_digests(docs.sparkSession, folder)


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents' token ids, read the files back and describe each document's ids."""
    return encode_corpus(documents(spark, base_dir))
