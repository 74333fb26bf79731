"""Quality rules: word counts, repetition, and divergence from the language's usual text.

Everything is a column expression, so texts never leave the JVM. A document is
described by two histograms: character classes, and common words. Each is
compared with the histogram of all documents of the same language by
Jensen-Shannon distance (0 to 1). Short texts are too noisy for that and are
exempt below a minimum length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import scratch_path

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = "[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for on with as was be by this are from or an "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es "
    "le la les et des en un du une que est pour qui dans par sur au avec il pas "
    "el los las de y se del con no su al lo como más pero sus ya o este sí").split()
#: Fewer words fail; so does a larger share (percent) of words in repeated three-word runs.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Largest distance of the character classes that passes.
MOST_CLASS_DISTANCE = 0.28
#: The same for common words: a fixed part plus one that falls with the square root of the
#: number of words, as sampling noise does; shorter texts than the last number are exempt.
MOST_WORD_DISTANCE, WORD_NOISE, WORDS_TO_JUDGE = 0.22, 0.6, 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    ``windows`` has a hash per window start. Sorting the hashes with their
    starts brings repeats together; the starts of repeats, back in text order,
    cover three words each, less their overlap.
    """
    def repeats(ordered: Column) -> Column:
        alike = lambda p, k: F.coalesce(F.get(ordered, k)["h"] == p["h"], F.lit(False))
        starts = F.transform(ordered, lambda p, k: F.when(alike(p, k - 1) | alike(p, k + 1), p["i"]))
        return F.array_sort(F.filter(starts, lambda i: i.isNotNull()))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(ordered, repeats), covered))


def measures(docs: DataFrame) -> DataFrame:
    """One row per document: id, language, the base counts and both histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda column, characters: F.length(F.translate(column, characters, ""))
    words = (docs.select("doc_id", "lang", text.alias("text"))
             .withColumn("words", F.filter(F.split("text", SPACES), lambda w: w != "")))
    window = lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(3)])
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(COMMON_WORDS))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \t-\r]"))
    prepared = words.select(
        "doc_id", "lang", "text", "words", F.array_join("words", "").alias("letters"), lines.alias("lines"),
        F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"),
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("common"))
    counted = prepared.select(
        "doc_id", "lang", "common", F.size("words").cast("bigint").alias("n_words"),
        F.length("letters").cast("bigint").alias("word_chars"),
        (F.length("text") - without(F.col("text"), SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows")).cast("bigint").alias("n_repeat_words"),
        F.mask("letters", F.lit("X"), F.lit("x"), F.lit("n"), F.lit(None)).alias("classes"))
    has = lambda character: F.length("classes") - F.length(F.replace("classes", F.lit(character), F.lit("")))
    named = [has(c) for c in "Xxn"] + [F.col("n_symbols")]
    occurrences = [(F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
                   for w in COMMON_WORDS]
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[c.cast("double") for c in named]).alias("class_counts"),
        F.array(*occurrences).alias("word_counts"))


def histogram(counts: Column, total: Column) -> Column:
    """Shares of the total, with a last bin for what no other bin counts."""
    rest = total - F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.transform(F.concat(counts, F.array(F.greatest(rest, F.lit(0.0)))), lambda x: x / F.greatest(total, F.lit(1)))


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def references(measured: DataFrame) -> DataFrame:
    """Histograms of all text by language; ``language`` is null for documents without one."""
    summed = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(k))) for k in range(n)])
    totals = [F.sum("word_chars").alias("chars"), F.sum("n_words").alias("words"),
              summed("class_counts", 4).alias("classes"), summed("word_counts", len(COMMON_WORDS)).alias("common")]
    return (measured.groupBy(F.col("lang").alias("language")).agg(*totals)
            .select("language", histogram(F.col("classes"), F.col("chars")).alias("usual_classes"),
                    histogram(F.col("common"), F.col("words")).alias("usual_words")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, base rules and the verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A null or empty text has no words and fails the base rules. Rows without a
    language are compared with the language whose usual text is nearest, or with
    each other if no row has a language. An empty table gives an empty result.
    """
    measured = measures(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Read back from files, the references have a known size, by which Spark chooses the joins.
    path = scratch_path(docs.sparkSession, "usual-text")
    references(measured).write.parquet(path)
    usual = docs.sparkSession.read.parquet(path)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distances = [distance(histogram(F.col("class_counts"), F.col("word_chars")), F.col("usual_classes")).alias("class_distance"),
                 distance(histogram(F.col("word_counts"), F.col("n_words")), F.col("usual_words")).alias("word_distance")]
    labelled = measured.join(usual, F.col("lang") == F.col("language")).select(*counts, *distances)
    nearest = F.min(F.struct(F.col("language").isNull().alias("unnamed"), (F.col("class_distance") + F.col("word_distance")).alias("both"),
                             "class_distance", "word_distance"))
    others = (measured.where("lang IS NULL").crossJoin(usual).select("row", "language", *counts, *distances)
              .groupBy("row", *counts).agg(nearest.alias("nearest"))
              .select(*counts, "nearest.class_distance", "nearest.word_distance"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual_text = (F.col("class_distance") <= MOST_CLASS_DISTANCE) & (
        (F.col("n_words") < WORDS_TO_JUDGE) | (F.col("word_distance") <= MOST_WORD_DISTANCE + WORD_NOISE / F.sqrt("n_words")))
    return (labelled.union(others).withColumn("base_failed", failed)
            .select(*counts, "base_failed", (~F.col("base_failed") & usual_text).alias("kept"), "class_distance", "word_distance"))
