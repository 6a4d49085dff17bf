"""Secret scan: credentials by pattern, and strings that do not compress near sensitive words.

A random string costs a compressor nearly all its bytes, even when it is
primed with the surrounding code and with a dictionary of common identifiers;
ordinary names and words cost little.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import documents, id_and_bytes

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: Words that make a string nearby suspicious, and how far from them it may stand on either side, in characters.
_SENSITIVE = re.compile(r"auth|bearer|credential|passw|passphrase|private|secret|signature|token|api.?key", re.ASCII | re.IGNORECASE)
CONTEXT = 80
#: Strings without a break; shorter ones cannot be told from words by their compressed size.
_STRING = re.compile(r"""[^\s"'`<>(){}\[\],;:=]{12,}=*""")
#: Dates, addresses and amounts, which have two letters at most.
_NUMBER = re.compile(r"(?:[\W\d_]*+[A-Za-z]?+){2}[\W\d_]*+")
#: Compressed bytes per byte from which a string counts as random; names and words, also unknown ones, cost less.
MIN_NOVELTY = 0.7
#: Identifiers and values that code is full of, which must not look new.
IDENTIFIERS = (
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ access_token refresh_token client_id client_secret "
    "authorization: Bearer api_key apiKey secret_key private_key public_key session_id username password passphrase "
    "signature example changeme placeholder your-token-here localhost 127.0.0.1 2023-01-01T00:00:00Z application/json "
    "Content-Type: https://www.example.com/index.html import return function const public static void string config "
    "environment process.env os.environ getenv settings default null none true false version utf-8 sha256 base64 "
    "account address amount array backup balance buffer cache change client column count country create current customer "
    "database date delete description device document email enable error event field file filter find first format get "
    "group handler header image index input insert item last length level limit line link list load local location log "
    "manager many max message method min model module name network next node number object offset option order output "
    "page parameter parent path payment place plugin position previous price process product profile project property "
    "query queue range record region remove report request response result role row schema search select server service "
    "set size source start state status step stop store system table target task template test text time title type "
    "update upload url user valid value vendor view width window worker ")


def novelty(text: str, start: int, stop: int, compress=zstandard.ZstdCompressor(level=3, write_content_size=False)) -> float:
    """Bytes that the string adds to its compressed surroundings, per byte.

    The identifiers are compressed along, so that common letters are cheap next to the
    others even where a text is short.  Names in capitals are measured in lower case.
    """
    around = (IDENTIFIERS + text[max(0, start - 4 * CONTEXT):start] + " " + text[stop:stop + 4 * CONTEXT]).encode(errors="replace")
    string = text[start:stop]
    string = (string.lower() if string.isupper() else string).encode(errors="replace")
    return (len(compress.compress(around + string)) - len(compress.compress(around))) / len(string)


def random_strings(text: str, words: list[re.Match]) -> Iterator[tuple[int, int]]:
    """(start, end) of every string near one of the sensitive ``words`` that compresses badly, whole and in order."""
    near = 0
    for m in _STRING.finditer(text) if words else ():
        start, stop = m.span()
        while near < len(words) and words[near].end() + CONTEXT < start:
            near += 1
        if near == len(words):
            return
        if words[near].start() - CONTEXT <= stop and m.group().isascii() and not _NUMBER.fullmatch(m.group()):
            if novelty(text, start, stop) >= MIN_NOVELTY:
                yield start, stop


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of every secret, sorted; ends are exclusive."""
    known = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    words = list(_SENSITIVE.finditer(text))
    if words:  # the assignments' keys are all sensitive words
        known += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    known.sort()
    starts, ends = [k[0] for k in known], list(accumulate((k[2] for k in known), max))
    novel = []
    for start, stop in random_strings(text, words):
        before = bisect_left(starts, stop)
        if not before or ends[before - 1] <= start:  # no pattern has found it
            novel.append((start, 3, stop))
    return sorted(known + novel)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end in characters) of every row.

    Null and empty texts have none.  Repeated rows stay repeated, and each has its secrets.  Texts
    are scanned whole and one at a time, whatever their length; equal secrets are all listed.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in
                      secrets_in((text.as_py() or b"").decode(errors="replace"))] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return id_and_bytes(docs).mapInArrow(of, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: numbers by pattern, and all places."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count = "CAST(size(filter(secrets, s -> s.kind = '{0}')) AS LONG) AS n_{0}".format
    return find_secrets(documents(spark, base_dir)).select(
        "doc_id", *(F.expr(count(k)) for k in KINDS[:3]),
        F.sha2(F.expr(listed("filter(secrets, s -> s.kind <> 'novel')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed("secrets")).alias("spans"))
