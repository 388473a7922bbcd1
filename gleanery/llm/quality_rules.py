"""Quality rules whose thresholds adapt to each language and source, with native expressions only.

What is a usual word length or share of capitals depends on the language and the site. So each signal is summed up
per language and source in a quantile sketch, and a document fails where it lies far outside its peers' quartiles.
Unlike a fixed percentile, such fences remove nothing from a source that is clean throughout.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, VLDB 2019). Sketches merge by adding counts,
so they can be stored and extended, and their quantiles do not depend on partitioning or on the order of merging.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.columns import (
    WORD_PATTERN,
    nest_columns,
    text_or_empty,
    unnest_columns,
    extract_words,
)
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import salted_join
from gleanery.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_stutters",
    "n_repeat_words",
)

# A bucket is this much wider than the one before, so a quantile is right within 1%. Smaller values share bucket 0.
BUCKET_GROWTH, SMALLEST_VALUE = 1.02, 1e-4


class QualityRule(NamedTuple):
    """A signal, the ratio of two counts, and the least distance of its fences from the quartiles.

    The margin matters where most documents agree, as in having no symbols at all.
    """

    name: str
    numerator: str
    denominator: str
    margin: float
    fails_low: bool = False

    def signal(self) -> Column:
        """The value for a measured document, null if it has no words."""
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 2.5, fails_low=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.4),
    QualityRule("stutters", "n_stutters", "n_words", 0.2),
)


def evaluate_quality_rules(
    docs: DataFrame, reach: float = 3.0, min_peers: int = 200
) -> DataFrame:
    """Measure documents with a ``lang`` and a ``source``, fit thresholds on them all, and apply those.

    The result is that of :func:`apply_thresholds`, for the columns ``doc_id``, ``lang`` and ``source``.
    """
    measured = materialize(
        compute_text_stats(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        ),
        "measured",
    )
    return apply_thresholds(
        measured, fit_thresholds(build_signal_sketches(measured), reach, min_peers)
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS``, which are all zero for a null or empty text.

    Lines count if they have a word, and ``n_dup_lines`` are those equal to an earlier one. ``n_stutters`` are words
    equal to the word before. ``n_repeat_words`` lie in a window of five words that the text has more than once.
    """
    text = F.col("text")
    rows = with_columns_no_pushdown(
        nest_columns(docs, text=text_or_empty()), {"words": extract_words(text)}
    )
    window = ", ".join(f"words[start + {shift}]" for shift in range(REPEAT_WINDOW))
    starts = f"slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))"
    windows = F.expr(f"transform({starts}, (word, start) -> xxhash64({window}))")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    rows = with_columns_no_pushdown(rows, {"windows": windows, "lines": lines})

    # Sorting brings equal windows together. Texts in which no window repeats are spared it.
    in_order = """CASE WHEN size(array_distinct(windows)) = size(windows) THEN array()
        ELSE sort_array(transform(windows, (hash, start) -> named_struct('hash', hash, 'start', start))) END"""
    rows = with_columns_no_pushdown(rows, {"windows": F.expr(in_order)})
    has_twin = "(window, i) -> window.hash = get(windows, i - 1).hash OR window.hash = get(windows, i + 1).hash"
    rows = with_columns_no_pushdown(
        rows, {"repeats": F.expr(f"sort_array(filter(windows, {has_twin}).start)")}
    )
    newly_covered = f"transform(repeats, (start, i) -> least(start - get(repeats, i - 1), {REPEAT_WINDOW}))"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stutters": F.expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        "n_repeat_words": F.expr(f"aggregate({newly_covered}, 0, (sum, n) -> sum + n)"),
    }
    return unnest_columns(
        rows, **{name: counts[name].cast("long") for name in COUNT_COLUMNS}
    )


def build_signal_sketches(
    measured: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """The sketches of all documents with words, as rows of ``lang``, ``source``, ``rule``, ``bucket`` and ``n``."""
    signals = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.signal()))
    )
    values = measured.filter("n_words > 0").select(
        "lang", "source", F.explode(signals).alias("rule", "value")
    )
    bucket = F.ceil(
        F.log(BUCKET_GROWTH, F.greatest(F.col("value") / SMALLEST_VALUE, F.lit(1.0)))
    )
    return values.groupBy("lang", "source", "rule", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketches that the documents behind all given ones would have together."""
    rows = reduce(DataFrame.unionByName, sketches)
    return rows.groupBy("lang", "source", "rule", "bucket").agg(F.sum("n").alias("n"))


def fit_thresholds(
    sketches: DataFrame,
    reach: float = 3.0,
    min_peers: int = 200,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Per ``lang`` and ``source``, the map ``fences`` from each rule to its ``low`` and ``high`` threshold.

    They lie ``reach`` interquartile ranges, or the rule's margin if that is more, outside the quartiles. A source
    with under ``min_peers`` documents in a language takes the fences of the whole language, which come from the
    merged sketches of its sources. A null language or source is a group like any other.
    """
    sketches = materialize(sketches, "sketches")
    own = _compute_iqr_fences(sketches, F.struct("lang", "source"), reach, rules)
    shared = _compute_iqr_fences(sketches, F.struct("lang"), reach, rules).selectExpr(
        "peers AS language", "fences AS shared"
    )
    both = own.withColumn("language", F.struct("peers.lang")).join(shared, "language")
    return both.select(
        "peers.*", F.expr(f"if(n_peers >= {min_peers}, fences, shared) AS fences")
    )


def _compute_iqr_fences(
    sketches: DataFrame, peers: Column, reach: float, rules: Sequence[QualityRule]
) -> DataFrame:
    # The windows run over the buckets of one sketch, of which there are a few hundred.
    sketch = Window.partitionBy("peers", "rule")
    buckets = sketches.groupBy(peers.alias("peers"), "rule", "bucket").agg(
        F.sum("n").alias("n")
    )
    buckets = buckets.withColumns(
        {
            "rank": F.sum("n").over(sketch.orderBy("bucket")),
            "n": F.sum("n").over(sketch),
        }
    )
    middle = (
        SMALLEST_VALUE
        / math.sqrt(BUCKET_GROWTH)
        * F.pow(F.lit(BUCKET_GROWTH), "bucket")
    )
    lower, upper = (
        F.min(F.when(F.col("rank") >= share * F.col("n"), middle))
        for share in (0.25, 0.75)
    )
    margins = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.name, rule.margin))
    )
    slack = F.greatest(reach * (upper - lower), margins[F.col("rule")])
    fence = F.struct((lower - slack).alias("low"), (upper + slack).alias("high"))
    per_rule = buckets.groupBy("peers", "rule").agg(
        fence.alias("fence"), F.max("n").alias("n")
    )
    fences = F.map_from_entries(F.sort_array(F.collect_list(F.struct("rule", "fence"))))
    return per_rule.groupBy("peers").agg(
        fences.alias("fences"), F.max("n").alias("n_peers")
    )


def apply_thresholds(
    measured: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, the array ``failed_rules``, and ``kept`` for the documents that fail neither.

    Whatever its peers are like, a document fails the base with under 10 words or over 20% repeated words.
    A value on a fence passes, and so does a document whose language and source have no thresholds.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rows = nest_columns(
        measured,
        doc_id=F.col("doc_id"),
        peers=F.struct("lang", "source"),
        base_failed=(F.col("n_words") < MIN_WORDS) | too_repetitive,
        signals=F.struct(*(rule.signal().alias(rule.name) for rule in rules)),
    )
    lookup = thresholds.select(F.struct("lang", "source").alias("peers"), "fences")
    failures = []
    for rule in rules:
        value = F.col("signals")[rule.name]
        fence = F.col("fences")[rule.name]
        failures.append(
            F.when(
                (value > fence["high"]) | (value < fence["low"]) & rule.fails_low,
                rule.name,
            )
        )
    failed_rules = F.array_compact(F.array(*failures))
    return unnest_columns(
        salted_join(rows, lookup, ["peers"], ["doc_id"], "left"),
        base_failed=F.col("base_failed"),
        failed_rules=failed_rules,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
    )
