"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Results are materialized between stages, so losing an
executor recomputes at most part of one stage. See the operators' docstrings for edge-case
handling; every stage accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tradeloom.llm import (
    decontamination,
    jaccard_join,
    mixing,
    plans,
    quality_ranking,
    token_files,
)
from tradeloom.llm.staging import results_in, scratch, load_or_compute
from tradeloom.workspace import materialize, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality ranking, including those with null or empty text.

    Rows are scored on text alone, regardless of id, so duplicates are kept or dropped together.
    """
    return quality_ranking.drop_low_quality(
        docs, plans.read_labels(spark, sf_dir, "quality")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Duplicate ids are reduced to one row. Rows with a null id or no words are ungrouped and kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows with the same id are kept or dropped together. Rows with a null id or no words are kept.
    """
    return decontamination.drop_leaks(
        docs, plans.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the standard mixture, preserving the token count.

    A null language or source is treated as a regular value. Rows with the same id and mixture leaf
    are sampled together.
    """
    plan = mixing.plan_mixture(plans.mixture_sizes(docs), plans.MIXTURE)
    domain_df = plans.with_domain(
        docs.select("doc_id", "lang", "source", struct("*").alias("whole"))
    )
    return mixing.sample_by_mixture(domain_df, plan, plans.MIXTURE).select("whole.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token files and return each row's location in them and a checksum.

    The first epoch is a seeded shuffle of all documents. Later epochs hold the upsampled documents,
    each in a different order. Every row is written, with null text treated as an empty string.
    """
    shuffled_df = mixing.shuffle_epochs(docs, plans.SEED)
    return plans.export_and_verify(shuffled_df, out, mixing.TRAINING_ORDER)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, out: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Token files are written to ``out``, by default a new directory under ``spark.checkpoint.dir``.
    Only these files and the result are retained, unless a shared directory ``work`` is given to
    persist each stage's output. A rerun with that directory skips completed stages and token files,
    so use a new one whenever the input tables change.
    """
    out = out or new_scratch_path(spark, "token-files")
    # Fail fast if the final stage would be unable to write to the output directory.
    token_files.resolve_shard_uri(spark, out)
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (write_stage_name, write_stage) = STAGES
    with scratch(docs, "corpus-stages") as checkpoint, results_in(checkpoint):
        for name, stage in selection_stages:
            compute = partial(stage, spark, docs, sf_dir)
            docs = (
                load_or_compute(spark, f"{work}/{name}", compute)
                if work
                else checkpoint(compute())
            )
        return materialize(write_stage(spark, docs, sf_dir, out), write_stage_name)
