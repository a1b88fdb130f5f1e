"""Quality rules for documents, in DataFrame functions alone.

Basic counts come first: words, symbols, repeated lines and words in repeated
three-word windows. Then a document's two histograms, of character classes and
of common words (all others share a bin), are compared with those of each language by Jensen-Shannon
distance. The language that is nearest counts, so a wrong or missing language
tag does no harm. A document far from all languages is not kept. Histograms of
few words say little, so short documents are judged by the basic counts alone.

Words are runs of characters other than space, tab and line or page breaks.
Null texts count as empty. Rows are judged one by one, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read, stage

MIN_WORDS = 50
MIN_JUDGED = 100  # words below which histograms are not compared
MIN_COMMON = 10  # common words below which a document does not tell a language's shares
FARTHEST_CLASSES = 0.3
FARTHEST_WORDS = 0.28  # of labelled documents, 1 good one in 2,931 is farther, and 5 bad ones in 262 are nearer
_SPACE = r"[\x20\x09-\x0D]"

#: Character classes besides white space, as patterns.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{N}", "symbol": r"[#*$%&|<>@=+_~^{}\[\]\\/]", "mark": r"[.,;:!?'\"()-]"}

#: Common words by language.
COMMON_WORDS = {
    "en": "the of and to in is that for on with as are he be at this from it was by".split(),
    "fr": "le la les de des du et un une que qui pour dans par sur est elle au avec ou".split(),
    "de": "der die das und in den von zu mit sich des auf ist im dem nicht ein eine als auch".split(),
    "es": "el la los las de del y en que un una por con para su se al es lo como".split(),
}
_ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})
_COMMON_FORMS = [*_ALL_COMMON, *(w.capitalize() for w in _ALL_COMMON)]


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the basic counts, characters by class, and the common words
    in each row."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, _SPACE + "+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.transform(F.filter("words", lambda w: w.isin(_COMMON_FORMS)), lambda w: F.lower(w))
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    parts = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
        F.array(
            F.length("text") - F.length(F.array_join("words", "")),
            *[F.length("text") - F.length(F.regexp_replace("text", p + "+", "")) for p in CLASSES.values()],
        ).cast("array<double>").alias("classes"),
        common.alias("common"),
    )
    # Sorting brings equal windows together.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return parts.withColumn("placed", F.when(repeats, placed)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered("placed"), F.lit(0)).cast("long").alias("n_repeat_words"),
        "classes", "common",
    )


def _covered(placed: str) -> Column:
    """How many words lie in windows that occur twice or more: each repeated
    one covers up to three words. ``placed`` holds windows and their positions,
    sorted."""
    marked = F.transform(
        placed,
        lambda x, k: F.when((x["w"] == F.get(placed, k - 1)["w"]) | (x["w"] == F.get(placed, k + 1)["w"]), x["i"]),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        F.sort_array(F.filter(marked, lambda i: i.isNotNull())),
        start,
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"],
    )


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
    return F.transform(histogram, lambda x: (x + 0.01) / (total + 0.01 * F.size(histogram)))


def _divergence(p: Column, q: Column) -> Column:
    """What one bin with shares ``p`` and ``q`` adds to twice the divergence."""
    return p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q))


def _distance(twice: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), twice / 2))


def _one_of(words: list[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(words)


def _language() -> Column:
    """The language whose common words a row has most of."""
    return F.array_max(
        F.array(*[F.struct(F.size(F.filter("common", _one_of(words))).alias("n"), F.lit(name).alias("name")) for name, words in COMMON_WORDS.items()])
    )["name"]


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of each row, ``base_failed``, its distances to the nearest
    language, and ``kept``."""
    spark = docs.sparkSession
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stage(with_counts(docs).withColumn("base_failed", failed).withColumn("language", _language()), "counts")
    judged = counted.where((F.col("n_words") >= MIN_JUDGED) & ~F.col("base_failed"))
    usable = F.size("common") >= MIN_COMMON

    # A language's shares are the mean of those of its documents: at most one
    # row for each language, and one for each of its words.
    each = [F.avg(F.element_at(_shares(F.col("classes")), k + 1)) for k in range(len(CLASSES) + 1)]
    other = F.avg(1 - F.size("common") / F.col("n_words"))
    languages = judged.where(usable).groupBy("language").agg(F.count("*").alias("n"), F.array(*each).alias("classes"), other.alias("other")).orderBy("language").collect()
    found = judged.select("row", "language", F.col("n_words").alias("total"), usable.alias("usable"), F.explode("common").alias("word"))
    shares = stage(
        found.groupBy("row", "language", "total", "usable", "word").agg(F.count("*").alias("n")).select("row", "language", "usable", "word", (F.col("n") / F.col("total")).alias("p")), "shares"
    )
    size = {r.language: r.n for r in languages}
    usual = {(r.language, r.word): r.p / size[r.language] for r in shares.where("usable").groupBy("language", "word").agg(F.sum("p").alias("p")).collect()}
    if not languages:
        far = counted.withColumn("word_distance", F.lit(None).cast("double")).withColumn("class_distance", F.lit(None).cast("double"))
    else:
        table = spark.createDataFrame(
            [(w, *(usual.get((name, w), 0.0) + 1e-6 for name in size)) for w in _ALL_COMMON], ["word", *(f"q_{name}" for name in size)]
        )
        # A word that a document lacks adds its share in the language.
        by_word = shares.join(F.broadcast(table), "word").groupBy("row").agg(
            *[F.sum(_divergence(F.col("p"), F.col(f"q_{name}")) - F.col(f"q_{name}")).alias(f"d_{name}") for name in size]
        )
        others = 1 - F.size("common") / F.col("n_words") + 1e-6
        by_rest = [
            _distance(1 - r.other + F.coalesce(f"d_{r.language}", F.lit(0.0)) + _divergence(others, F.lit(r.other + 1e-6))) for r in languages
        ]
        compared = (F.col("n_words") >= MIN_JUDGED) & ~F.col("base_failed")
        own = _shares(F.col("classes"))
        by_class = [
            _distance(F.aggregate(F.zip_with(own, F.array(*map(F.lit, r.classes)), _divergence), F.lit(0.0), lambda a, b: a + b)) for r in languages
        ]
        far = counted.withColumn("class_distance", F.least(*by_class, F.lit(1.0))).join(by_word, "row", "left")
        far = far.withColumn("word_distance", F.when(compared, F.least(*by_rest, F.lit(1.0))))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= FARTHEST_CLASSES) & (F.coalesce("word_distance", F.lit(0.0)) <= FARTHEST_WORDS)
    return far.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < MIN_JUDGED) | near)).alias("kept"), "class_distance", "word_distance",
    )


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on each of ``documents``."""
    return judge_quality(read(spark, base, "documents"))
