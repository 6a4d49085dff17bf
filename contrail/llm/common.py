"""Table access, stored intermediate results and word splitting for the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir
from contrail.sources.tables import read_table

#: Words are runs of characters other than space and the controls \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"

#: Words whose hashes a Python worker keeps.
STORED_WORDS = 500_000

#: Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes, whatever other columns there are."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))


def plain_words(data: bytes | None) -> list[bytes]:
    """Lower-case words of letters and digits; other scripts' characters all count as letters."""
    return data.translate(LETTERS).split() if data else []


class WordHashes(dict):
    """Hash of each word, kept for the words met lately."""

    def __missing__(self, word: bytes | str) -> int:
        if len(self) > STORED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def text_groups(batch: pa.RecordBatch, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of text, or one longer text, to bound a worker's memory."""
    first = total = 0
    for i, length in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist(), 1):
        total += length
        if total > size or i == batch.num_rows:
            yield batch.slice(first, i - first)
            first, total = i, 0


def shared_folder(spark: SparkSession) -> str:
    """Folder that driver and executors share: the session's checkpoint folder.

    Where none is set, one under the warehouse is taken, which is shared too.
    """
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return checkpoint_dir(spark)


def saved(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written as a compressed table into the shared folder, and read back.

    Later steps then depend on the files alone, not on executors that may be lost.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def hex_digest(text) -> F.col:
    return F.sha2(text.cast("binary"), 256)
