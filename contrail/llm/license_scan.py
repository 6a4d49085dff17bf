"""License scan: find license notices in texts, whole phrases and slightly changed copies.

Every run of three words of a text is joined to the same runs in the notices.
Matches of an unchanged copy lie on one diagonal (place in the text less place
in the notice); words put in or left out move the rest to a neighbouring one.
Diagonals close to each other are merged, and a span counts if most of its own
length was found in the notice, so that single paragraphs of a license count too.
Licenses borrow from each other: of spans that overlap, the one with the most matches stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import documents
from contrail.llm.license_texts import NOTICES

#: Phrases that name a license by themselves: the words before "license", and the label.
PHRASES = {"mit": "mit", "apache": "apache", "general public": "gpl"}
#: Words in a run, the distance of diagonals that belong together, and the share of a span's runs that must match.
RUN, NEAR, MIN_SHARE = 3, 3, 0.7
#: Matching runs from which a part of a notice counts; of shorter notices, MIN_SHARE must match.
MIN_RUNS = 15

_SPLIT = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: str = "text") -> Column:
    return F.expr(f"filter(split(lower(coalesce({text}, '')), '{_SPLIT}'), w -> w <> '')")


def _runs(words: str = "words") -> Column:
    """Hash of each run of three words, by its place."""
    return F.expr(f"""transform(slice({words}, 1, greatest(size({words}) - {RUN - 1}, 0)),
                      (w, i) -> xxhash64(w, get({words}, i + 1), get({words}, i + 2)))""")


def notice_runs(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``run``, ``notice``, ``label``, ``place`` and ``n_runs`` for each run of words of the notices."""
    rows = [(i, label, re.sub(r"\s+", " ", text)) for i, (label, text) in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, label string, text string").withColumn("words", _words())
    table = table.withColumn("runs", _runs())
    return table.select("notice", "label", F.size("runs").alias("n_runs"), F.posexplode("runs").alias("place", "run"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``label``, ``start`` (in words) and ``share`` of each notice or part of one that is found.

    The notices are a short list given by the caller, so their runs are broadcast.  Null and
    empty texts have none, very long ones are searched whole, and repeated rows count as one text.
    """
    runs = F.broadcast(notice_runs(docs.sparkSession, notices or NOTICES))
    split = docs.select("doc_id", _words().alias("words"))
    placed = split.select("doc_id", F.posexplode(_runs()).alias("at", "run"))
    votes = (placed.join(runs, "run").groupBy("doc_id", "notice", "label", "n_runs", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("start"), F.max("at").alias("stop"), F.count_distinct("at").alias("votes")))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > NEAR
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("apart").over(order))
              .groupBy("doc_id", "notice", "label", "n_runs", "group")
              .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("votes").alias("votes")))
    length = F.col("stop") - F.col("start") + 1
    spans = merged.withColumn("share", F.least(F.lit(1.0), F.col("votes") / length)).where(
        (F.col("share") >= MIN_SHARE) & (F.col("votes") >= F.least(F.lit(MIN_RUNS), MIN_SHARE * F.col("n_runs"))))
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop", "notice")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    places = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "place", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max_by(F.struct("label", "start", "share"), F.struct("votes", "share", -F.col("notice")))
    return places.groupBy("doc_id", "place").agg(best.alias("best")).select("doc_id", "best.*")


def find_phrases(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` (start in words, label) of whole phrases in every row.

    Null and empty texts have no words; repeated rows stay repeated.
    """
    ends = F.expr("""if(contains(lower(text), 'license'),
                        filter(transform(words, (w, i) -> if(w = 'license', i, -1)), i -> i > 0), array())""")
    cases = " ".join(
        f"WHEN concat_ws(' ', {', '.join(f'get(words, i - {n - k})' for k in range(n))}) = '{phrase}' "
        f"THEN struct(CAST(i - {n} AS LONG) AS start, '{label}' AS label)"
        for phrase, label in PHRASES.items() for n in [phrase.count(" ") + 1])
    split = docs.select("doc_id", "text", _words().alias("words")).withColumn("ends", ends)
    return split.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.expr(f"filter(transform(ends, i -> CASE {cases} END), p -> p IS NOT NULL)").alias("places"))


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, from whole phrases and from notices."""
    docs = documents(spark, base_dir)
    notices = find_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    found = find_phrases(docs).join(notices, "doc_id", "left")
    named = F.expr("array_sort(array_distinct(places.label))")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"), F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
