"""Quality rules whose limits adapt to each language and source, as DataFrame expressions.

Quantile sketches of a few measures are built per (lang, source) and merged per language and over all
documents. A document fails a rule when its measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxiloc.functions.json_values import evaluate_once
from proxiloc.llm.tables import saved

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"

#: A measure is too far out beyond the quartiles by so many times their distance.
REACH = 3.0
#: Groups of fewer documents use the limits of their language, or else of all documents.
LEAST_GROUP = 100
#: Values that a sketch holds per level; the error of a quantile falls with it.
SKETCH_SIZE = 1000
#: The measures, whether low values fail too, and the least distance between quartiles that is assumed.
MEASURES = {
    "word_length": (True, 0.3),
    "symbols_per_word": (False, 0.1),
    "duplicate_lines": (False, 0.1),
    "repeated_words": (False, 0.1),
}


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in three-word windows that occur twice or more in the array.

    Windows are sorted by hash with their places, so equal ones are neighbours; each place found then
    covers three words less those that the next place covers.
    """
    n = F.size(words)
    window = lambda x, i: F.struct(F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))
    windows = F.sort_array(F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), window))
    return F.when(n < 4, 0).otherwise(_covered(windows))


def _covered(windows: Column) -> Column:
    # Each one-element transform evaluates its argument once and names it for the expressions inside.
    def named(value: Column, use) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def places(sorted_windows: Column) -> Column:
        same = lambda x, i: F.get(sorted_windows, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(sorted_windows, i + 1)["hash"].eqNullSafe(x["hash"])
        return F.sort_array(F.transform(F.filter(sorted_windows, same), lambda x: x["place"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    return named(windows, lambda x: named(places(x), covered))


def text_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in three-word windows found at least twice. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    cut = evaluate_once(documents.select("doc_id", "lang", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", NOT_SYMBOL, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("words")),
    }
    return cut.select("doc_id", "lang", "source", *(x.cast("long").alias(k) for k, x in counts.items()))


def _fences(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group: the number of documents, and for each measure the lowest and highest value that passes."""
    limits = [F.kll_sketch_get_n_double("word_length").alias(f"{name}_n")]
    for measure, (both, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(x)) for x in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        lowest = low - reach if both else F.lit(float("-inf"))
        limits.append(F.struct(lowest.alias("low"), (high + reach).alias("high")).alias(f"{name}_{measure}"))
    return sketches.select(*(F.col(x).alias(f"{name}_{x}") for x in keys), *limits)


def apply_quality_rules(documents: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated_percent`` of them in repeated
    windows. Other documents are kept if each of ``MEASURES`` lies within its group's limits. The limits
    come from all documents that pass the base rules; null languages and sources are groups of their own.
    Only doc_id, text, lang and source are read; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    counts = saved(spark, text_measures(documents).withColumn("base_failed", failed), "measures")
    measured = counts.withColumns({
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_words") * 10,
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    })
    sketch = [F.kll_sketch_agg_double(x, SKETCH_SIZE).alias(x) for x in MEASURES]
    by_source = saved(spark, measured.where("not base_failed").groupBy("lang", "source").agg(*sketch), "sketches")
    merge = [F.kll_merge_agg_double(x, SKETCH_SIZE).alias(x) for x in MEASURES]
    source, lang = _fences(by_source, ["lang", "source"], "source"), _fences(by_source.groupBy("lang").agg(*merge), ["lang"], "lang")
    every = _fences(by_source.groupBy(F.lit(1).alias("one")).agg(*merge), ["one"], "all")

    groups = by_source.select("lang", "source").join(source, F.col("lang").eqNullSafe(F.col("source_lang")) & F.col("source").eqNullSafe(F.col("source_source")))
    groups = groups.join(lang, F.col("lang").eqNullSafe(F.col("lang_lang"))).join(every, F.lit(1) == F.col("all_one"))
    pick = lambda x: F.when(F.col("source_n") >= LEAST_GROUP, F.col(f"source_{x}")).when(F.col("lang_n") >= LEAST_GROUP, F.col(f"lang_{x}")).otherwise(F.col(f"all_{x}"))
    limits = groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(pick(x).alias(f"limit_{x}") for x in MEASURES))
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for x in MEASURES:
        within &= F.col(x).between(F.col(f"limit_{x}")["low"], F.col(f"limit_{x}")["high"])
    return judged.select(*counts.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
