"""Quality rules whose thresholds adapt to each language and source.

Every document is measured once. Mergeable KLL quantile sketches per language
and source summarise each measure; the sketches of a language's sources merge
into one for the language, and all into one for the corpus, and every threshold
leans on the next wider one, the more so the fewer documents it rests on. Documents far above the usual range of
their own group are dropped by a join with the thresholds. Everything is
Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.columns import let
from revspine.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# measure: (its value, least excess over the median that may drop a document)
MEASURES = {
    "word_length": ("word_chars / n_words", 3.0),
    "symbols": ("n_symbols / n_words", 0.1),
    "repeated_lines": ("n_dup_lines / n_words", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}
USUAL = 0.75
SPREADS = 4.0
# The next wider group counts like so many documents of the group's own.
BORROWED = 200


def repeated_words(words: Column) -> Column:
    """Words inside windows of five consecutive words that occur twice or more in the text.

    Windows are compared by hash. Only when some repeat are they sorted with
    their positions, so that equal ones meet; every repeated window then adds
    the words not yet covered by the one before it.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(
        *[words[i + k] for k in range(WINDOW)]))

    def positions(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.array_sort(F.transform(F.filter(
            F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))).alias("again"))),
            lambda x: x["again"]), lambda x: x["i"])))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    counted = let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(positions(hashes))))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts the rules use; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", "lang", "source", text.alias("text"), F.filter(
        F.split(text, f"[{SPACES}]+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return found.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def thresholds(stats: DataFrame) -> DataFrame:
    """Per language and source, the highest usual value of each measure.

    That is the median plus four times the distance to the upper quartile, or
    plus the measure's least excess if that is more. A group of ``n`` documents
    gives its own value the weight ``n / (n + 200)`` and its language's the rest; the
    language leans on the corpus likewise, so no verdict jumps at a fixed size. Null
    languages and sources are groups of their own.
    """
    groups = stats.where("n_words > 0").groupBy("lang", "source").agg(*[
        F.kll_sketch_agg_double(F.expr(value).cast("double")).alias(name) for name, (value, _) in MEASURES.items()])
    merge = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    languages = groups.groupBy("lang").agg(*merge)

    def limits(sketches: DataFrame, prefix: str, *keys: str) -> DataFrame:
        def limit(name: str, excess: float) -> Column:
            middle, usual = [F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, USUAL)]
            return middle + F.greatest(SPREADS * (usual - middle), F.lit(excess))
        size = F.kll_sketch_get_n_double(next(iter(MEASURES)))
        return sketches.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys], (size / (size + BORROWED)).alias(f"{prefix}weight"), *[
            F.when(size > 0, limit(name, excess)).alias(f"{prefix}{name}") for name, (_, excess) in MEASURES.items()])

    def leaning(prefix: str, name: str, wider: Column) -> Column:
        return F.col(f"{prefix}weight") * F.col(f"{prefix}{name}") + (1 - F.col(f"{prefix}weight")) * wider

    whole = limits(languages.agg(*merge), "all_").first()
    own, wide = limits(groups, "own_", "lang", "source"), limits(languages, "lang_", "lang")
    return own.join(wide, F.col("own_lang").eqNullSafe(F.col("lang_lang"))).select(
        F.col("own_lang").alias("for_lang"), F.col("own_source").alias("for_source"),
        *[leaning("own_", name, leaning("lang_", name, F.lit(whole[f"all_{name}"]).cast("double"))).alias(f"max_{name}")
          for name in MEASURES])


def apply_rules(documents: DataFrame) -> DataFrame:
    """Each document's counts, ``base_failed`` (too short or too repetitive by fixed rules) and ``kept``.

    ``kept`` needs the fixed rules passed and no measure above the threshold
    of the document's language and source.
    """
    stats = stored(measured(documents), "quality-counts")
    limits = thresholds(stats)
    usual = F.lit(True)
    for name, (value, _) in MEASURES.items():
        usual = usual & F.coalesce(F.expr(value) <= F.col(f"max_{name}"), F.lit(True))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (stats.join(limits, stats["lang"].eqNullSafe(limits["for_lang"])
                       & stats["source"].eqNullSafe(limits["for_source"]), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
            .select(*stats.columns, "base_failed", "kept"))
