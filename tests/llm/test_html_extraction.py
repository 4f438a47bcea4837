"""Test the block labeller on hand-written layouts unseen in training. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import SCHEMAS, generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, stored
from tradeloom.llm import html_extraction
from tradeloom.llm.kernels import lstm
from tradeloom.llm.kernels.block_vectors import extract_leaves, vectorize_leaves

# "{own}" and "{title}" mark article blocks; "{said}", "{word}" and "{links}" mark boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>{word}</h1><p>{said}</p><nav>{links}</nav></header><main><article>
        <header><h1>{title}</h1></header><p>{own}<p>{own}<aside><p>{said}</aside><h2>{title}</h2>
        <ul><li>{title}<li>{title}</ul><blockquote>{own}</blockquote><p>{own}
        <footer>{said}</footer></article><section id=comments><h2>{word}</h2>
        <article><p>{said}</article><article><p>{said}</article></section>
        <form><p>{said}</p><button>{word}</button></form></main><footer><p>{said}</footer>""",
    "classes": """<div class="cookieBanner"><p>{said}</div><div id="top-menu">{links}</div>
        <div class="wrap has-sidebar"><div class="post-body tag-social"><h2>{title}</h2><p>{own}
        <div class="ad-slot">{said}</div><p>{own}<p>{title}<p>{own}</div>
        <div class="comment-list"><div><b>{word}</b><p>{said} {said}</div></div>
        <div class="sidebar"><h3>{word}</h3><p>{said}</p>{links}</div></div>
        <div class="site-footer">{said}</div>""",
    "unnamed": """<div class=k1>{links}</div><div class=k2><div class=k3><h1>{title}</h1>
        <p>{own}<p>{own}<h2>{title}</h2><p>{own}<p>{title}</div>
        <div class=k4><h3>{word}</h3><div><span>{word}</span><p>{said}</div>
        <div><span>{word}</span><p>{said}</div></div></div>
        <div class=k5><h3>{word}</h3>{links}</div><div class=k6>&copy; {said}</div>""",
    "divisions": """<div><div>{said} <a href=/>{word}</a></div></div><div>{links}</div>
        <div><h1>{title}</h1><div>{own}</div><div>{own}</div><div>{own}</div></div>
        <div><div>{said}</div>{links}</div>""",
    "table": """<TABLE><TR><TD>{links}<TD><H1>{title}</H1><FONT size=2>{own}<BR><BR>{own}<BR> <BR>
        {own}</FONT><TR><TD colspan=2>&copy; {said}</TABLE>""",
    "one form": """<form id=page><div id=nav>{links}</div><div id=content><h1>{title}</h1>
        <p>{own}<p>{own}<p>{own}</div><div id=footer>{said}</div></form>""",
    "compound names": """<div id=topmenu>{links}</div><div id=cookiebar>{said}</div>
        <div id=maincontent><h1>{title}</h1><p>{own}<div class=adbox>{said}</div><p>{own}
        <div class=sharebar>{said}</div></div><div id=rightsidebar><p>{said}</div>
        <div id=usercomments><p>{said}<p>{said}</div><div id=pagefooter>{said}</div>""",
    "anchors": """<nav>{links}</nav><article><h1><a href=/>{title}</a></h1><p>{own}
        <h2><a name=part>{title}</a></h2><p>{own}<p><a href=/>{title}</a><p>{own}</article>""",
    "hidden": """<article><h1>{title}</h1><p title="not hidden">{own}<div hidden>{said}</div>
        <div style="display: none">{said}</div><p>{own}</article>""",
    "no boxes": "{links}<h1>{title}</h1><p>{own}<p>{own}<p>{own}<hr><p>&copy; {said}",
    "long unsigned comments": """<div>{links}</div><div><h1>{title}</h1><p>{own}<p>{own}</div>
        <div><h3>{word}</h3><div><p>{said} {said} {said}</div><div><p>{said} {said}</div>
        <div><p>{said} {said} {said}</div></div><div>&copy; {said}</div>""",
    "no article": "<nav>{links}</nav><div class=ad>{said}</div><footer>{said}</footer>",
    "only text": "<p>{own}</p><p>{own}</p>",
}


def filled(layout: str, rng: random.Random) -> tuple[str, str]:
    """Render a layout with random text and return the HTML and the expected article text."""
    word_ranges = {"own": (20, 90), "title": (2, 8), "said": (8, 45), "word": (1, 2)}
    article = []

    def render_placeholder(match: re.Match) -> str:
        if match[1] == "links":
            return f"<ul>{''.join(f'<li><a href=/>{generate_text(rng, 1)}</a>' for _ in range(5))}</ul>"
        text = generate_text(rng, rng.randint(*word_ranges[match[1]])) + "." * (
            match[1] in ("own", "said")
        )
        article.extend([text] * (match[1] in ("own", "title")))
        return text

    return re.sub(r"{(\w+)}", render_placeholder, layout), "\n".join(article)


def extract_texts(spark, networks, pages: list[str]) -> list[str]:
    pages_df = table(
        spark, [(i, None, page) for i, page in enumerate(pages)], SCHEMAS["pages"]
    )
    texts_df = html_extraction.extract_main_text(pages_df, networks).orderBy("page_id")
    return [row["text"] for row in collect_records(texts_df)]


@pytest.fixture(scope="module")
def networks(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    return html_extraction.fit_block_labeller(with_conflicting_columns(pages_df))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<p>d<br>e<br>\n<br>f", ["ab c", "d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy 1 < 2",
            ["<p> &amp; \U0001f600 © 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script>a<!-- <p> -->b<STYLE>p{}</Style >c',
            ["abc"],
        ),
        ("<a title='1 > 0' href=/x>a</a><svg/>b<svg><text>no</text></svg>c", ["abc"]),
        ("<div>a<select><option>no</div>b<noscript><p>no</p></noscript>c", ["a", "bc"]),
        ("</p></div><b><div>a</b>b</div>c<p class='cut", ["ab", "c"]),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<!DOCTYPE html><?xml?><![x]><p>&nbsp;</p><script>never ends<p>no", []),
    ],
    ids=range(8),
)
def test_extracts_blocks_from_edge_case_markup(page, blocks):
    assert [leaf.text for leaf in extract_leaves(page)] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from("p /p div /div a /a b /b li td tr br hr x é".split())))
def test_arbitrary_nesting_preserves_text_and_order(tokens):
    leaves = extract_leaves(
        "".join(token if token in "xé" else f"<{token}>" for token in tokens)
    )
    text = "".join(leaf.text for leaf in leaves).replace(" ", "")
    assert text == "".join(token for token in tokens if token in "xé")
    assert not leaves or np.isfinite(vectorize_leaves(leaves)).all()


def reference_log_odds(network: lstm.Network, vectors: np.ndarray) -> np.ndarray:
    embedded = np.tanh(vectors @ network.embedding + network.embedding_bias)
    logits = embedded @ network.shortcut
    timesteps = range(len(vectors))
    for direction, order in enumerate((timesteps, reversed(timesteps))):
        hidden = cell = np.zeros(lstm.HIDDEN)
        for t in order:
            gate_inputs = (
                np.append(embedded[t], hidden) @ network.gates[direction]
                + network.gate_bias[direction]
            )
            input_gate, forget_gate, output_gate, candidate = 1 / (
                1 + np.exp(-gate_inputs.reshape(4, -1))
            )
            cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            hidden = output_gate * np.tanh(cell)
            logits[t] += hidden @ network.readout[direction, :, 0]
    return logits


def test_batched_logits_and_gradient_match_per_sequence_reference():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 3])
    network = lstm.Network(
        *(3.0 * param.astype(float) for param in lstm.Network.random(5, rng))
    )
    vectors = rng.normal(size=(13, 5))
    labels = rng.choice([0, 1, np.nan], 13)

    def compute_logits(weights: lstm.Network) -> np.ndarray:
        sequences = np.split(vectors, lengths.cumsum())
        return np.hstack(
            [reference_log_odds(weights, sequence) for sequence in sequences]
        )

    def compute_loss(weights: lstm.Network) -> float:
        return np.nansum(
            np.logaddexp(0, compute_logits(weights)) - labels * compute_logits(weights)
        )

    assert lstm.log_odds(network, network.embed(vectors), lengths) == pytest.approx(
        compute_logits(network)
    )
    for name, grad in (
        lstm.gradient(network, vectors, labels, lengths)._asdict().items()
    ):
        delta, weights = 1e-6 * rng.normal(size=grad.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (grad * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_from_unseen_layouts(spark, networks, name):
    pages, articles = zip(
        *(filled(LAYOUTS[name], random.Random(seed)) for seed in range(100))
    )
    assert sum(map(str.__eq__, extract_texts(spark, networks, pages), articles)) >= 95


def test_extracts_exact_article_from_unseen_sample_pages(
    spark, networks, larger_tables
):
    def parse_article(page: str) -> str:
        parts = re.split("<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        return "\n".join(map(" ".join, filter(None, texts)))

    pages = [row["html"] for row in stored(larger_tables, "pages")]
    assert extract_texts(spark, networks, pages) == list(map(parse_article, pages))


def test_edge_case_rows_match_documented_behavior(spark, networks):
    rng = random.Random(1)
    lines = [generate_text(rng, rng.randint(1, 30)) for _ in range(20_000)]
    long_page = f"<nav><a>menu</a></nav><article><p>{'<p>'.join(lines)}</article><footer>end</footer>"
    nested_page = f"{'<div>' * 50_000}<article><p>{lines[0]}."
    cases = {
        None: "",
        "": "",
        " <br> ": "",
        long_page: "\n".join(lines),
        nested_page: f"{lines[0]}.",
    }
    rows = [(key, None, page) for key in (1, 1, None) for page in cases]
    pages_df = with_conflicting_columns(
        table(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 text", "1 blocks")
    result_df = html_extraction.extract_main_text(pages_df, networks)
    assert_same_rows(
        collect_records(result_df), [(key, url, cases[page]) for key, url, page in rows]
    )


def test_block_at_decision_threshold_is_kept(spark, networks):
    zero_networks = [lstm.Network(*map(np.zeros_like, networks[0]))]
    assert extract_texts(spark, zero_networks, ["<nav>a</nav><p>b"]) == ["a\nb"]


def test_ground_truth_overrides_markup_and_training_is_deterministic(spark):
    layout = "<nav>{links}</nav><article><p>{said}</article><aside class=q><pre>{own}</pre></aside>"
    pages = [filled(layout, random.Random(seed)) for seed in range(120)]
    rows = [(i, *page) for i, page in enumerate(pages[:100])] * 2 + [(None, None, None)]
    train_df = table(spark, rows, "page_id long, html string, body string")
    options = {"main_text": "body", "n_composed": 50, "n_networks": 1, "steps": 60}
    first_fit, second_fit = (
        html_extraction.fit_block_labeller(train_df.repartition(n), **options)
        for n in (1, 3)
    )
    assert all(map(np.array_equal, *first_fit, *second_fit))
    holdout_pages, articles = zip(*pages[100:])
    assert extract_texts(spark, first_fit, holdout_pages) == list(articles)
