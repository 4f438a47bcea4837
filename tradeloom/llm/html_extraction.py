"""Main-text extraction from web pages with a recurrent block classifier.

Each page is parsed into a sequence of leaf blocks, encoded as tag path, hashed word and structural
features. Bidirectional LSTMs classify each block with the whole page as context, which lets them
distinguish a short line of the article from a long comment below it.

No manual labels are needed. Semantic markup such as ``<article>`` or ``class="sidebar"`` provides
weak labels, and the pages' words also fill synthetic layouts with and without such markup (see
``kernels.layouts``). Markup only supplies features and labels: the networks make every prediction.
"""

from collections import defaultdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    lit,
    octet_length,
    posexplode,
    struct,
    xxhash64,
)

from tradeloom.llm.batching import map_texts
from tradeloom.llm.kernels import block_labels
from tradeloom.llm.kernels.lstm import Network
from tradeloom.llm.text import text_or_empty


def fit_block_labeller(
    pages: DataFrame,
    *,
    main_text: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 256 << 10,
    n_composed: int = 1_500,
    n_networks: int = 3,
    steps: int = 700,
    seed: int = 0,
) -> list[Network]:
    """Train networks in parallel, each on sampled pages and its own ``n_composed`` synthetic pages.

    Samples up to ``max_pages`` ids by hash, then drops pages larger than ``max_page_bytes``. Only
    the weights are collected to the driver. Where the ``main_text`` column is given and not null,
    it overrides the markup: a block is labelled as article if it matches a line of that text.
    """
    if min(n_composed, n_networks, steps) < 1:
        raise ValueError("training needs at least one composed page, network and step")
    main_text_col = col(main_text) if main_text else lit(None)
    page = struct(
        text_or_empty("html").alias("html"),
        main_text_col.cast("string").alias("main_text"),
    )
    keyed_pages = pages.select(
        xxhash64(lit(seed), "page_id").alias("draw"), page.alias("page")
    )
    sampled_keys = (
        keyed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    # An empty placeholder page ensures every network is trained even if the sample is empty.
    placeholder_page = pages.sparkSession.range(1).selectExpr(
        "id draw", "'' html", "'' main_text"
    )
    seeds = lit([seed * n_networks + member for member in range(n_networks)])
    train = partial(block_labels.train_network, n_composed, steps)
    weight_rows = (
        keyed_pages.join(broadcast(sampled_keys), "draw")
        .groupBy("draw")
        .agg(F.min("page").alias("page"))
        .select("draw", "page.*")
        .filter(octet_length("html") <= max_page_bytes)
        .union(placeholder_page)
        .select("*", posexplode(seeds).alias("member", "seed"))
        .repartitionById(n_networks, "member")
        .groupBy("member")
        .applyInArrow(
            lambda table: train(table),
            "seed long, name string, shape array<long>, weights array<float>",
        )
        .collect()
    )
    weights_by_seed = defaultdict(dict)
    for row in weight_rows:
        weights_by_seed[row.seed][row.name] = np.array(row.weights, np.float32).reshape(
            row.shape
        )
    return [
        Network(**weights_by_seed[network_seed])
        for network_seed in sorted(weights_by_seed)
    ]


def label_blocks(pages: DataFrame, networks: list[Network]) -> DataFrame:
    """Score every block of each page, returning ``page_id``, ``url`` and ``blocks`` per row.

    Each block has ``text``, ``tag`` and ``probability``, and ends at a block-level tag or a double
    ``<br>``. Character references are decoded and whitespace, including a single ``<br>``, is
    collapsed to single spaces. Scripts, styles, HTML comments and similar content are excluded.
    """
    return map_texts(
        pages.select("page_id", "url", col("html").alias("text")),
        partial(block_labels.label_pages, networks),
        "blocks array<struct<text: string, tag: string, probability: double>>",
    )


def extract_main_text(
    pages: DataFrame, networks: list[Network], threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, one block per line.

    The threshold is inclusive. Null pages, empty pages and pages without an article yield empty
    text. There is no limit on page length or nesting depth, and malformed markup is parsed on a
    best-effort basis. Null ids and URLs pass through, duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    article_blocks = F.filter("blocks", lambda block: block["probability"] >= threshold)
    text = array_join(article_blocks["text"], "\n").alias("text")
    return label_blocks(pages, networks).select("page_id", "url", text)
