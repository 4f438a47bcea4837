"""Plans that process crawled pages from the bank directory site."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.crawl import (
    bank_directory,
    compute_page_depths,
    extract_page_links,
    build_page_list,
    find_malformed_responses,
)
from tradeloom.plans.common import report_load_counts, save
from tradeloom.sources.files import export_banks
from tradeloom.sources.tables import read_table
from tradeloom.workspace import new_scratch_path


def _read_crawl_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_responses", spread=True)


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every link and its country from the crawled index and country pages."""
    return extract_page_links(_read_crawl_responses(spark, tables)).drop("source")


def merge_page_lists(spark: SparkSession, tables: str) -> DataFrame:
    """List the pages to fetch: all index links, plus the first occurrence of every other path."""
    return build_page_list(extract_page_links(_read_crawl_responses(spark, tables)))


def crawl_page_depths(spark: SparkSession, tables: str) -> DataFrame:
    """Traverse the link graph to find pages that are unfetched or beyond a two-level crawl."""
    return compute_page_depths(_read_crawl_responses(spark, tables))


def build_bank_directory(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Build the bank directory from the crawled pages and export it as JSON and quoted CSV.

    Responses that are not valid JSON are saved alongside the exports so they can be refetched.
    """
    out = out or new_scratch_path(spark, "directory")
    responses = _read_crawl_responses(spark, tables)
    malformed = save(find_malformed_responses(responses), out, "unparsed")
    report_load_counts(
        spark, out, "build_bank_directory", unparsed_responses=malformed.count()
    )
    return export_banks(bank_directory(responses), out)
