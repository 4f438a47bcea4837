"""Quality rules with adaptive bounds per language and source, using only built-in Spark functions.

Typical values vary by group: German words are longer than English ones, and forums use more symbols
than news. Each signal's quartiles are therefore estimated from a mergeable KLL sketch of the
document's group, and a document fails if it lies far outside them. Unlike a percentile cutoff,
these outlier bounds (Tukey fences) remove nothing from an entirely clean group.

Small groups give noisy estimates, so source quartiles are shrunk toward the language's, and those
toward the corpus's. One formula applies at every size, with less shrinkage for larger groups.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tradeloom.llm.staging import (
    lasting,
    broadcast_or_salted_join,
    scratch,
    load_or_compute,
)
from tradeloom.llm.text import WORD, let, positions, text_or_empty, extract_words
from tradeloom.operators.relational import task_shard

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SKETCH_SIZE = 1024
QUARTILES = (0.25, 0.75)
GROUP_KEYS = {"source": ["lang", "source"], "language": ["lang"]}


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is the minimum IQR, in case quartiles coincide."""

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.count) / greatest(col(self.per), lit(1))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
}


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that repeat in the text."""
    ngram_starts = positions(size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_entry(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("first")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                *(get(sorted_ngrams, index + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = array_distinct(
        transform(ngram_starts, lambda start: xxhash64(get_ngram(start)))
    )
    exact_count = let(
        let(sort_array(transform(ngram_starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(hashes) > size(words) - REPEAT_WINDOW, 0).otherwise(exact_count)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, text metrics and ``base_failed``."""
    text = col("text")
    word_metrics = let(
        extract_words(text),
        lambda words: struct(
            size(words), length(concat_ws("", words)), _repeated_word_count(words)
        ),
    ).cast("struct<n_words: long, word_chars: long, n_repeat_words: long>")
    line_metrics = let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda lines: struct(size(lines), size(lines) - size(array_distinct(lines))),
    ).cast("struct<n_lines: long, n_dup_lines: long>")
    keys = ["doc_id", col("lang").cast("string"), col("source").cast("string")]
    metrics = documents.select(*keys, text_or_empty().alias("text")).select(
        *keys,
        word_metrics.alias("of_words"),
        line_metrics.alias("of_lines"),
        regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.select(*keys, "of_words.*", "of_lines.*", "n_symbols").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _sketch_merge_aggs(signals: Mapping[str, QualitySignal]) -> list[Column]:
    sketches = (kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in signals)
    return [F.sum("n_documents").alias("n_documents"), *sketches]


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a KLL sketch per signal, ``lang`` and ``source`` from rows that pass the base rules.

    Sketches from separate batches can be stored and unioned to represent the full dataset.
    """
    sketches = (
        kll_sketch_agg_double(signal.value(), SKETCH_SIZE).alias(name)
        for name, signal in signals.items()
    )
    return (
        metrics.filter(~col("base_failed"))
        .groupBy("lang", "source", task_shard())
        .agg(F.count("*").alias("n_documents"), *sketches)
        .groupBy("lang", "source")
        .agg(*_sketch_merge_aggs(signals))
    )


def _quartiles(sketches: DataFrame, signals: Mapping[str, QualitySignal]) -> DataFrame:
    """Return the lower and upper quartiles of every signal as one array per group."""
    exprs = (
        kll_sketch_get_quantile_double(name, lit(q))
        for name in signals
        for q in QUARTILES
    )
    quartiles = array(*exprs).alias("quartiles")
    scope_dfs = []
    for scope, keys in {**GROUP_KEYS, "corpus": []}.items():
        sketches = sketches.groupBy(*keys).agg(*_sketch_merge_aggs(signals))
        group = array(*keys).cast("array<string>").alias("group")
        non_empty = sketches.filter(col("n_documents") > 0)
        scope_dfs.append(
            non_empty.select(lit(scope).alias("scope"), group, "n_documents", quartiles)
        )
    return reduce(DataFrame.union, scope_dfs)


def fit_outlier_bounds(
    sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    *,
    spreads: float = 4.0,
    prior_documents: float = 20.0,
) -> DataFrame:
    """Fit outlier bounds (``fences``) per ``group`` at each ``scope``: source, language and corpus.

    A group's quartiles are averaged with its parent's, weighted by its document count and
    ``prior_documents`` respectively. Bounds lie ``spreads`` interquartile ranges beyond them.
    """
    if spreads < 0 or prior_documents < 0:
        raise ValueError(
            f"spreads and prior must not be negative: {spreads}, {prior_documents}"
        )

    def shrink_to_prior(groups: DataFrame) -> DataFrame:
        weight = col("n_documents") / (col("n_documents") + prior_documents)
        mean = zip_with(
            "quartiles", "prior", lambda raw, prior: prior + weight * (raw - prior)
        )
        return groups.select("scope", "group", "n_documents", mean.alias("quartiles"))

    def compute_bounds(index: int, name: str) -> Column:
        q1, q3 = (col("quartiles")[2 * index + offset] for offset in (0, 1))
        margin = spreads * greatest(q3 - q1, lit(signals[name].least_spread))
        lower_bound = q1 - margin if signals[name].two_sided else lit(0.0)
        return struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(name)

    with scratch(sketches, "quality-quartiles") as store:
        quartiles = store(_quartiles(sketches, signals))
        sources, languages, corpus = (
            quartiles.filter(col("scope") == scope) for scope in (*GROUP_KEYS, "corpus")
        )
        corpus_quartiles = corpus.select("quartiles").scalar()
        languages = store(
            shrink_to_prior(languages.withColumn("prior", corpus_quartiles))
        )
        parents = languages.selectExpr("group AS parent", "quartiles AS prior")
        sources = sources.withColumn("parent", F.slice("group", 1, 1))
        sources = broadcast_or_salted_join(
            sources, parents, "parent", spread_by="group"
        )
        groups = shrink_to_prior(sources).union(languages).union(corpus)
        bounds = struct(*(compute_bounds(*signal) for signal in enumerate(signals)))
        return lasting(
            groups.withColumn("fences", bounds).drop("quartiles"), "quality-fences"
        )


def apply_outlier_bounds(
    metrics: DataFrame,
    bounds: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``kept``, ``outliers``, and the ``scope`` and bounds (``fences``) applied to each row.

    Groups not seen during fitting fall back to their parent's bounds.
    """
    joined = metrics
    for scope, keys in GROUP_KEYS.items():
        bounds_col = struct("scope", "fences").alias(f"of_{scope}")
        scope_bounds = bounds.filter(col("scope") == scope).select("group", bounds_col)
        keyed = joined.withColumn("group", array(*keys))
        joined = broadcast_or_salted_join(keyed, scope_bounds, "group", "left").drop(
            "group"
        )
    corpus = (
        bounds.filter(col("scope") == "corpus")
        .select(struct("scope", "fences"))
        .scalar()
    )

    def flag_outlier(name: str, signal: QualitySignal) -> Column:
        signal_bounds = col("narrowest")["fences"][name]
        return when(
            ~signal.value().between(signal_bounds["low"], signal_bounds["high"]), name
        )

    outliers = array_compact(array(*(flag_outlier(*item) for item in signals.items())))
    return joined.withColumn(
        "narrowest", coalesce("of_source", "of_language", corpus)
    ).select(
        *metrics.columns,
        (~col("base_failed") & (size(outliers) == 0)).alias("kept"),
        array_join(outliers, ",").alias("outliers"),
        "narrowest.*",
    )


def apply_quality_rules(
    documents: DataFrame, bounds_dir: str | None = None, **fit_kwargs: float
) -> DataFrame:
    """Compute full-text metrics, then fit and apply outlier bounds (see ``fit_outlier_bounds``).

    Null and empty texts have no words and fail the base rules. A null ``lang`` or ``source`` forms
    its own group. Bounds are inclusive. Duplicate rows are each counted and returned, and empty
    input returns no rows.

    For groups with more than ``SKETCH_SIZE`` rows, quartiles are nondeterministic estimates with a
    rank error of about 0.3%. For reproducible results, pass ``bounds_dir``: the first run saves its
    bounds there, and later runs reuse them.
    """
    metrics = lasting(compute_quality_metrics(documents), "quality-measures")

    def fit() -> DataFrame:
        with scratch(documents, "quality-sketches") as store:
            return fit_outlier_bounds(store(sketch_signals(metrics)), **fit_kwargs)

    bounds = (
        load_or_compute(documents.sparkSession, bounds_dir, fit)
        if bounds_dir
        else fit()
    )
    return apply_outlier_bounds(metrics, bounds)
