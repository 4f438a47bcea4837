"""Predefined corpus jobs, each applying one operator to a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The classifiers exclude one fold
of the documents from training and flag it as ``held_out`` for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
    when,
)

from tradeloom.llm import (
    decontamination,
    html_extraction,
    infilling,
    jaccard_join,
    language_id,
    mixing,
    quality_ranking,
    quality_rules,
    resampling,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from tradeloom.llm.staging import lasting
from tradeloom.llm.text import text_or_empty
from tradeloom.sources.tables import repartition_if_unsplittable, table_path
from tradeloom.workspace import new_scratch_path

SEED = 7

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)

# Default data mixture. Unlisted sources fall back to the "web" domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
MIXTURE = (
    mixing.Level("domain", {"web": 0.5, "news": 0.3, "reference": 0.2}),
    mixing.Level("lang", {"en": 3.0}),
    mixing.Level("source", size_exponent=0.5),
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across cores if it would be read by a single task."""
    path = table_path(tables, name)
    return repartition_if_unsplittable(spark.read.parquet(path), path)


def read_labels(spark: SparkSession, tables: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column``, aliased to ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return labels.select("doc_id", col(column).alias("label"))


def _is_held_out(fold: int, n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def with_domain(documents: DataFrame) -> DataFrame:
    """Set each document's ``domain`` from its source."""
    cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return documents.withColumn("domain", coalesce(*cases, lit("web")))


def mixture_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's ``n_tokens`` and its grouping keys for the default mixture."""
    df = with_domain(documents).select("doc_id", "domain", "lang", "source", "text")
    return lasting(token_counts.count_tokens(df), "document-sizes")


def export_and_verify(
    documents: DataFrame, out: str | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum."""
    spark = documents.sparkSession
    output_dir = out or new_scratch_path(spark, "token-files")
    token_files.write_token_files(documents, output_dir, order=order)
    exported = token_files.read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def export_token_ids(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Export the corpus as flat token files and return each document's offset and checksum."""
    return export_and_verify(spark.read.parquet(table_path(tables, "documents")), out)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    documents = read_corpus_table(spark, tables, "documents")
    return decontamination.find_leaks(
        documents, read_corpus_table(spark, tables, "benchmark")
    )


def section_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's tokens in total and by section (first line, body and last line)."""
    documents = read_corpus_table(spark, tables, "documents")
    sections = token_counts.split_line_sections(text_or_empty())

    def get_token_count(name: str) -> Column:
        section = F.filter("sections", lambda section: section["name"] == name)[0]
        return section["n_tokens"].cast("long").alias(f"{name}_tokens")

    count_cols = map(get_token_count, ("opening", "body", "closing"))
    return token_counts.attribute_tokens(documents, sections).select(
        "doc_id", "n_tokens", *count_cols
    )


def adaptive_quality_rules(
    spark: SparkSession, tables: str, fences: str | None = None
) -> DataFrame:
    """Return each document's metrics, outlier bounds (per language and source) and pass/fail flag.

    Runs that share a ``fences`` directory reuse the bounds fitted by the first run.
    """
    documents = read_corpus_table(spark, tables, "documents")
    bound_cols = (
        col("fences")[name][side].alias(f"{name}_{side}")
        for name, signal in quality_rules.SIGNALS.items()
        for side in (("low", "high") if signal.two_sided else ("high",))
    )
    return quality_rules.apply_quality_rules(documents, fences).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "outliers",
        *bound_cols,
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a ranker trained on 75% of the labels."""
    held_out = _is_held_out(2, 4)
    labels = read_labels(spark, tables, "quality").filter(~held_out)
    scored = quality_ranking.classify_quality(
        read_corpus_table(spark, tables, "documents"), labels
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _is_held_out(2, 4)
    model = language_id.fit_language_model(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sample an equal-sized corpus with the default mixture, one row per document and epoch."""
    sizes = mixture_sizes(read_corpus_table(spark, tables, "documents"))
    return mixing.sample_by_mixture(sizes, mixing.plan_mixture(sizes, MIXTURE), MIXTURE)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched URLs."""
    return url_filter.filter_urls(
        spark.read.parquet(table_path(tables, "pages")), URL_RULES
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity and toxic span offsets, training on 80% of the labels."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _is_held_out(0, 5)
    labels = read_labels(spark, tables, "toxic").filter(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    offsets = transform(
        "spans", lambda span: concat_ws("-", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(offsets, " ").alias("offsets"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest ``doc_id``."""
    clusters = jaccard_join.near_duplicate_groups(
        read_corpus_table(spark, tables, "documents")
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and return split lengths and verification hashes."""
    documents = read_corpus_table(spark, tables, "documents")
    restored = infilling.restore_text(col("text"), col("form"))
    return infilling.fill_in_middle(documents, seed=SEED).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restored, 256).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    networks = html_extraction.fit_block_labeller(
        spark.read.parquet(table_path(tables, "pages"))
    )
    texts = html_extraction.extract_main_text(
        read_corpus_table(spark, tables, "pages"), networks
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def importance_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank a 25% importance sample."""
    documents = read_corpus_table(spark, tables, "documents")
    model = resampling.fit_importance(
        documents, read_corpus_table(spark, tables, "benchmark")
    )
    ranked = resampling.sample_by_importance(documents, model, seed=SEED)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
