"""A URL filter that extends allow/block rules with character n-gram models, in native Spark.

One variable-order Markov model is trained on the URLs that the rules allow and one on those they
block. Both use Witten-Bell smoothing, which gives more weight to frequent contexts with few
distinct next characters. A URL that matches no rule is classified by its mean log-likelihood ratio
per character, against a threshold calibrated on held-out URLs.

The models are stored as tables and applied with joins, so they scale with the crawl. The join keys
are skewed: nearly every URL has the window ``http:`` and every window has the empty context. The
joins are therefore salted once the tables are too large to broadcast.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tradeloom.llm.calibration import score_histogram
from tradeloom.llm.staging import (
    lasting,
    broadcast_or_salted_join,
    results_in,
    salted_join,
    scratch,
)
from tradeloom.llm.text import text_or_empty

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
START, END = "\x02", "\x03"
UNSEEN_CHANCE = 1 / 256
CALIBRATION_FOLDS = 5
# Log ratios are summed as fixed-point integers in this unit, so sums are independent of row order.
UNIT = 1e-9


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Per-verdict counts of n-grams, contexts and each context's distinct next characters."""

    order: int
    grams: DataFrame
    contexts: DataFrame


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``ruling``. Block wins ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH, group) for group in (1, 2)
    )

    def match_rule(rule: Rule) -> Column:
        rule_host = rule.host.lower()
        host_matches = (col("host") == rule_host) | col("host").endswith(
            f".{rule_host}"
        )
        rule_matches = host_matches & col("path").startswith(rule.path)
        return when(rule_matches, lit([rule_host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "ruling": best_match[1]}
    )


def _url_key() -> Column:
    return unhex(md5(text_or_empty("url"))).alias("url_key")


def _char_windows(order: int) -> Column:
    """Emit one window per URL character and end marker, with its ``order`` preceding characters."""
    padded = concat(lit(START * order), lower(text_or_empty("url")), lit(END))
    pattern = f"(?s)(?=(.{{{order + 1}}}))."
    return explode(regexp_extract_all(padded, lit(pattern), 1)).alias("window")


def _suffix_ngrams(order: int) -> Column:
    suffixes = (right("window", lit(length)) for length in range(1, order + 2))
    return explode(array(*suffixes)).alias("gram")


def _context() -> Column:
    return left("gram", F.length("gram") - 1).alias("context")


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Count ``url`` n-grams by ``ruling``, with contexts of up to ``order`` characters."""
    window_counts = (
        examples.select("ruling", _char_windows(order))
        .groupBy("window")
        .agg(
            *(count_if(col("ruling") == verdict).alias(verdict) for verdict in VERDICTS)
        )
    )
    ngrams = window_counts.select(_suffix_ngrams(order), *VERDICTS).groupBy("gram")
    ngrams = lasting(ngrams.agg(*(F.sum(v).alias(v) for v in VERDICTS)), "url-grams")
    contexts = ngrams.groupBy(_context()).agg(
        *(F.sum(verdict).alias(f"{verdict}_uses") for verdict in VERDICTS),
        *(
            count_if(col(verdict) > 0).alias(f"{verdict}_followers")
            for verdict in VERDICTS
        ),
    )
    return UrlModel(order, ngrams, lasting(contexts, "url-contexts"))


def _char_probability(verdict: str) -> Column:
    """Return the probability of a window's last character, interpolating shortest context first."""

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        context_count = stats[f"{verdict}_uses"]
        n_followers = stats[f"{verdict}_followers"]
        smoothed_count = (
            coalesce(stats[verdict], lit(0)) + n_followers * lower_order_prob
        )
        return when(
            context_count > 0, smoothed_count / (context_count + n_followers)
        ).otherwise(lower_order_prob)

    return aggregate("steps", lit(UNSEEN_CHANCE), interpolate)


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return each URL's ``log_ratio``, keyed by its MD5 ``url_key``. Positive favours allowing."""
    windows = urls.select(_url_key(), "url").select(
        "url_key", _char_windows(model.order)
    )
    count_cols = [name for name in model.contexts.columns if name != "context"]
    ngram_stats = struct(F.length("gram"), *VERDICTS, *count_cols)
    scaled_log_ratio = (
        log(_char_probability(ALLOW) / _char_probability(BLOCK)) / UNIT
    ).cast("long")
    distinct_windows = lasting(windows.select("window").distinct(), "url-windows")
    suffixes = distinct_windows.select(
        "window", _suffix_ngrams(model.order)
    ).withColumn("context", _context())
    with_context_counts = broadcast_or_salted_join(
        suffixes, model.contexts, "context", "left", "window"
    )
    log_ratios = (
        broadcast_or_salted_join(
            with_context_counts, model.grams, "gram", "left", "window"
        )
        .groupBy("window")
        .agg(sort_array(collect_list(ngram_stats)).alias("steps"))
        .select("window", scaled_log_ratio.alias("units"))
    )
    return (
        broadcast_or_salted_join(
            windows, lasting(log_ratios, "url-ratios"), "window", spread_by="url_key"
        )
        .groupBy("url_key")
        .agg((F.sum("units") * UNIT / count("*")).alias("log_ratio"))
    )


def _calibrate_threshold(labelled_urls: DataFrame, scores: DataFrame) -> float | None:
    if labelled_urls.filter(~col("held_out")).select("ruling").distinct().count() < len(
        VERDICTS
    ):
        return None
    holdout_df = (
        labelled_urls.filter("held_out")
        .select(_url_key(), "ruling")
        .join(scores, "url_key")
    )
    histogram = score_histogram(holdout_df, col("log_ratio"), col("ruling") == ALLOW)
    threshold = histogram.cut_at(histogram.best_quantile(balanced=True))
    return threshold if histogram.has_both_classes() else 0.0


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], *, order: int = 4
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``threshold``.

    A matching rule takes precedence. Other URLs are blocked if they score below the threshold,
    which minimizes balanced error on a 20% holdout of the rule-labelled URLs. If the holdout lacks
    a class the threshold is 0, and if the training set lacks one, only the rules block URLs.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model,
    with null treated as empty. Long URLs are not truncated. Duplicate URLs count once in training
    and share a verdict. Empty input returns no rows.
    """
    page_urls = pages.select("page_id", text_or_empty("url").alias("url"))
    held_out = (pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0).alias("held_out")
    urls = apply_rules(page_urls.select("url").distinct(), rules).select(
        "url", "ruling", held_out
    )
    with scratch(pages, "url-models") as store:
        urls = store(urls)
        labelled_urls = urls.filter(col("ruling").isNotNull())
        with results_in(store):
            scores = score_urls(
                urls, fit_url_model(labelled_urls.filter(~col("held_out")), order)
            )
        scores = lasting(scores, "url-scores")
        threshold = lit(_calibrate_threshold(labelled_urls, scores)).cast("double")
    model_verdict = when(col("log_ratio") < threshold, BLOCK).otherwise(ALLOW)
    scored_df = salted_join(
        page_urls.select("*", _url_key()), scores, "url_key", spread_by="page_id"
    )
    return apply_rules(scored_df, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("ruling", model_verdict).alias("verdict"),
        "log_ratio",
        threshold.alias("threshold"),
    )
