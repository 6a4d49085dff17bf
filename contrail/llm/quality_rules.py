"""Quality rules: drop documents whose make-up strays from their language's.

Two histograms describe a document: its character classes (letters, digits,
white space, other) and how often each of its language's commonest words
occurs.  Both are compared with the language's reference by Jensen-Shannon
distance, which lies between 0 (equal) and 1.  Short texts give unsteady
histograms, so each comparison asks for a minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import documents, free_name, saved

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
#: Name that languages without a word list share in the references.
OTHER = "other"
CLASSES, WORDS = 4, 13

#: Distances beyond which a document is rejected, and the words it must have to be judged.
MAX_CLASS_DISTANCE, MIN_CLASS_WORDS = 0.27, 50
#: The limit for common words is a share of the distance that a text without any of them has in its language.
MAX_WORD_SHARE, MIN_COMMON_WORDS = 0.95, 50


def measure(docs: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns of each row with its counts and histograms.

    Counts: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words
    (words in three-word windows that occur twice or more).  Histograms:
    ``classes`` and ``common`` (the 12 common words of ``language``, then all
    other words).  Null and empty texts count zero everywhere.
    """
    lists = F.create_map(*(F.lit(x) for lang, words in COMMON_WORDS.items() for x in (lang, words)))
    texts = docs.select(
        *carried, F.coalesce("text", F.lit("")).alias("text"),
        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(OTHER).alias("language"))
    split = texts.select(
        "*", F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.regexp_replace("text", r"\p{L}+", "").alias("no_letters"),
        F.coalesce(lists[F.col("language")], F.array().cast("array<string>")).alias("listed"))
    counted = split.select(
        *(c for c in split.columns if c not in ("text", "lines", "no_letters")),
        F.length("text").alias("n_chars_"), F.length("no_letters").alias("n_other_"),
        F.length(F.regexp_replace("no_letters", r"\p{N}+", "")).alias("n_marks_"),
        F.regexp_count("no_letters", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                  struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS hash, i AS at)))""").alias("windows"),
        F.expr("filter(transform(words, w -> lower(w)), w -> array_contains(listed, w))").alias("found"))
    repeated = counted.withColumn("repeats", F.expr("""
        sort_array(transform(filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash),
                             w -> w.at))"""))
    spaces = F.col("n_chars_") - F.col("word_chars")
    # The generator keeps later filters from being pushed down into, and copied over, these steps.
    return repeated.select(*docs.select(*carried).columns, F.inline(F.array(F.struct(
        "language", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("""aggregate(transform(repeats, (p, i) -> least(3, coalesce(get(repeats, i + 1) - p, 3))),
                  0L, (total, n) -> total + n)""").alias("n_repeat_words"),
        F.array(F.col("n_chars_") - F.col("n_other_"), F.col("n_other_") - F.col("n_marks_"), spaces,
                F.col("n_marks_") - spaces).alias("classes"),
        F.expr("""concat(transform(listed, c -> CAST(size(filter(found, w -> w = c)) AS LONG)),
                  array(n_words - size(found)))""").alias("common")))))


def language_references(measured: DataFrame) -> DataFrame:
    """One row per language with both histograms summed over all its documents."""
    def total(name: str, bins: int) -> Column:
        return F.array_compact(F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(bins))))

    return measured.groupBy("language").agg(total("classes", CLASSES).alias("class_reference"),
                                            total("common", WORDS).alias("word_reference"))


def jensen_shannon_distance(a: str, b: str) -> Column:
    """Distance of two histograms, columns with arrays of counts; 0 if either is empty."""
    total = "aggregate({0}, 0D, (s, n) -> s + n)".format
    share = "transform({0}, n -> n / aggregate({0}, 0D, (s, n) -> s + n))".format
    return F.expr(f"""
        if({total(a)} > 0 AND {total(b)} > 0,
           sqrt(greatest(0D, aggregate(zip_with({share(a)}, {share(b)}, (p, q) ->
                if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)),
                0D, (s, d) -> s + d) / 2)), 0D)""")


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """``measured`` with both distances, ``base_failed`` and ``kept``.

    ``references`` has one row per language, five at most, so it is broadcast.
    """
    bare = references.withColumn("bare", F.expr("transform(word_reference, (n, i) -> if(i = size(word_reference) - 1, 1L, 0L))"))
    limits = bare.withColumn("bare_distance", jensen_shannon_distance("bare", "word_reference")).drop("bare")
    judged = measured.join(F.broadcast(limits), "language", "left").withColumns({
        "class_distance": jensen_shannon_distance("classes", "class_reference"),
        "word_distance": jensen_shannon_distance("common", "word_reference"),
        "base_failed": F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")})
    strays = (((F.col("n_words") >= MIN_CLASS_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
              | ((F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_SHARE * F.col("bare_distance"))))
    return judged.withColumn("kept", ~F.col("base_failed") & ~strays).drop("bare_distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a rule rejects; empty and null texts go, being too short."""
    references = saved(language_references(measure(docs)))
    row = free_name(docs, "document")
    return judge(measure(docs, F.struct("*").alias(row)), references).where("kept").select(f"{row}.*")


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances from the language's reference and verdict of every document."""
    measured = saved(measure(documents(spark, base_dir), F.col("doc_id")))
    return judge(measured, language_references(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
