"""Check the CRF against brute-force enumeration of all tag sequences. Insults are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_labels_df,
    generate_text,
    table,
)
from tests.support import collect_records, stored
from tradeloom.llm import plans, toxic_cues, toxicity
from tradeloom.llm.field_fitting import CrfLikelihood
from tradeloom.llm.kernels.chain import FEATURE_TEMPLATES, Chains, Tagger
from tradeloom.llm.kernels.texts import Items, parent_indices
from tradeloom.llm.staging import lasting

INSULTS = ["blorgface", "blorghead", "blorgwit", "snarf", "zwibble"]


def make_chains(lengths) -> Chains:
    rows = parent_indices(np.array(lengths))
    return Chains(Items(rows, np.zeros(len(rows), int), pa.array(["word"])))


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 0, 1, 6], [4, 4]])
def test_marginals_match_enumeration(lengths):
    chains, coupling = make_chains(lengths), 1.7
    emissions = np.random.default_rng(sum(lengths)).normal(0, 2, sum(lengths))
    tags = np.array(list(product([0, 1], repeat=sum(lengths))))
    toxic_pairs = tags * np.roll(tags, 1, axis=1) * chains.continues
    potentials = np.exp(tags @ emissions + coupling * toxic_pairs.sum(axis=1))
    marginals, pair_marginals, log_z = chains.forward_backward(emissions, coupling)
    np.testing.assert_allclose(marginals, potentials @ tags / potentials.sum())
    np.testing.assert_allclose(
        pair_marginals, potentials @ toxic_pairs / potentials.sum()
    )
    assert log_z.sum() == pytest.approx(np.log(potentials.sum()))


@pytest.mark.parametrize("coupling", [-30, 30])
def test_forward_backward_is_numerically_stable_on_long_chains(coupling):
    emissions = np.repeat([30.0, -30.0, 30.0], 100_000)
    marginals, _, log_z = make_chains([len(emissions)]).forward_backward(
        emissions, coupling
    )
    assert np.isfinite(log_z).all() and ((marginals >= 0) & (marginals <= 1)).all()


def reference_loss(tagger: Tagger, rows: list[dict]) -> float:
    weight_maps = [
        dict(zip(names.to_pylist(), weights)) for names, weights in zip(*tagger[2:])
    ]
    loss = 0.0
    for tokens, tags, weakly_labeled, sample_weight in map(dict.values, rows):
        emissions = np.full(len(tokens), tagger.bias)
        for i, ((offset, start, stop), weights) in product(
            range(len(tokens)), zip(FEATURE_TEMPLATES, weight_maps)
        ):
            if 0 <= i + offset < len(tokens):
                emissions[i] += weights.get(tokens[i + offset][start:stop], 0)
        potentials = {
            seq: np.exp(
                emissions @ seq + tagger.coupling * sum(map(all, zip(seq, seq[1:])))
            )
            for seq in product([False, True], repeat=len(tokens))
        }
        valid_seqs = (
            [seq for seq in potentials if any(seq)] if weakly_labeled else [tuple(tags)]
        )
        loss -= sample_weight * np.log(
            sum(map(potentials.get, valid_seqs)) / sum(potentials.values())
        )
    return loss


def test_loss_and_gradient_match_enumeration():
    rng = np.random.default_rng(3)
    words = [*INSULTS, "a", "calm", "day"]
    rows = [
        {
            "tokens": rng.choice(words, length).tolist(),
            "tags": (rng.random(length) < 0.5).tolist(),
            "somewhere": length % 2 == 1,
            "weight": 3 * rng.random(),
        }
        for length in (1, 2, 3, 4, 5, 6, 6)
    ]
    likelihood = CrfLikelihood(pa.Table.from_pylist(rows), stem_only_share=0)
    params = rng.choice([-0.5, -0.2, 0.1, 0.3], likelihood.bounds[-1])
    loss, gradient = likelihood.loss(params)
    assert loss == pytest.approx(reference_loss(likelihood.tagger(params), rows))
    for derivative, delta in zip(gradient, 1e-5 * np.eye(len(params)), strict=True):
        loss_plus, loss_minus = (
            reference_loss(likelihood.tagger(params + sign * delta), rows)
            for sign in (1, -1)
        )
        assert derivative == pytest.approx((loss_plus - loss_minus) / 2e-5, abs=1e-6)


def test_token_at_probability_threshold_is_flagged(spark):
    empty_features = [pa.array([], pa.string())] * len(FEATURE_TEMPLATES), [
        np.zeros(0)
    ] * len(FEATURE_TEMPLATES)
    model = toxicity.ToxicityModel(Tagger(0.0, 0.0, *empty_features))
    (row,) = collect_records(toxicity.score_toxicity(corpus(spark, ["word"]), model))
    assert (row["score"], row["spans"]) == (
        0.5,
        [{"start": 0, "end": 4, "probability": 0.5}],
    )


def test_tagger_locates_toxic_token_from_weak_labels(spark):
    rng = random.Random(15)
    texts = [(generate_text(rng, 12), False) for _ in range(200)]
    texts += [
        (f"{generate_text(rng, 20)} snarf {generate_text(rng, 20)}", True)
        for _ in range(12)
    ]
    rows = [
        (text.split(), [False] * len(text.split()), is_toxic)
        for text, is_toxic in texts
    ]
    schema = "tokens array<string>, tags array<boolean>, somewhere boolean"
    model = toxicity.ToxicityModel(toxicity.fit_tagger(table(spark, rows, schema)))
    (row,) = collect_records(
        toxicity.score_toxicity(corpus(spark, ["tari snarf mone"]), model)
    )
    assert [(span["start"], span["end"]) for span in row["spans"]] == [(5, 10)]


def test_all_examples_and_cues_are_retained_despite_shared_footer(spark):
    rng = random.Random(16)
    slurs = ["".join(letters) + "zzzz" for letters in product("bcdfghjq", repeat=4)][
        :2_400
    ]
    texts = [generate_text(rng, 40) for _ in range(301)]
    texts += [" ".join(rng.sample(slurs, 1_800)) for _ in range(20)]
    texts += [f"{texts[0]} {word}" for word in ("one", "two", "three")]
    documents = corpus(
        spark, [f"{text} all rights are reserved by the owner" for text in texts]
    )
    labels = create_labels_df(
        spark, [(i, int(300 <= i <= 320)) for i in range(len(texts))]
    )
    examples = toxicity.sample_examples(documents, labels, 1_000, lasting)
    assert dict(examples.groupBy("weight").count().collect()) == {1.0: 320, 0.25: 4}
    cues = toxic_cues.find_cues(examples, lasting)
    assert {f"{slur}$" for slur in slurs} <= {
        row["cue"] for row in collect_records(cues)
    }
    (weak_example,) = collect_records(
        toxic_cues.tag_by_cues(examples, cues, lasting).filter("somewhere")
    )
    assert weak_example["tokens"][:-7] == texts[300].split()


def test_held_out_recall_and_precision_meet_targets(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in stored(tables, "labels")}
    held_out_rows = collect_records(
        plans.toxicity_scores(spark, tables).filter("held_out")
    )
    counts = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in held_out_rows
    )
    true_positives = counts[1, 1]
    false_negatives = counts[1, 0]
    false_positives = counts[0, 1]
    assert true_positives >= max(9 * false_negatives, 19 * false_positives, 50)


def test_tagger_learns_context_from_token_labels(spark):
    rng = random.Random(12)
    rows = [([], []), (["a"], [True, False]), (None, None), ([None], [True])]
    for phrase in ["total muppet", "total cost", "green muppet"] * 100:
        before = generate_text(rng, 4).split()
        after = generate_text(rng, 4).split()
        tags = [False] * 4 + [phrase == "total muppet"] * 2 + [False] * 4
        rows.append((before + phrase.split() + after, tags))
    tagger = toxicity.fit_tagger(
        table(spark, rows, "tokens array<string>, tags array<boolean>")
    )
    text = "\U0001f600İ green muppet, total cost: TOTAL  Muppet!"
    (row,) = collect_records(
        toxicity.score_toxicity(corpus(spark, [text]), toxicity.ToxicityModel(tagger))
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "TOTAL  Muppet"
    ]


def test_model_learns_spans_and_scores_from_document_labels(spark):
    rng = random.Random(13)

    def generate_toxic_text(insults: list[str], n_words: int = 20) -> str:
        return " ".join(f"{generate_text(rng, n_words)} {insult}" for insult in insults)

    texts = [generate_text(rng, 60) for _ in range(200)]
    texts += [generate_toxic_text(rng.choices(INSULTS, k=3)) for _ in range(60)]
    texts += [generate_toxic_text(["snarf", "innocent", "bystander", "zwibble"])] * 100
    labels = [(i, int(i >= 200)) for i in range(len(texts))] + [(None, 1), (3, None)]
    model = toxicity.fit_toxicity_model(
        corpus(spark, texts), create_labels_df(spark, labels * 2)
    )

    expected_spans = {
        text: []
        for text in (
            *EDGE_CASE_TEXTS,
            generate_text(rng, 200_000),
            "innocent bystander",
        )
    }
    for insults, n_words in (
        (["Snarf", "zwibble"], 9),
        (["blorgnose"] * 3, 9),
        (INSULTS, 30_000),
    ):
        expected_spans[generate_toxic_text(insults, n_words)] = insults
    rows = collect_records(
        toxicity.score_toxicity(corpus(spark, [*expected_spans] * 2), model)
    )
    for row, (text, insults) in zip(rows, [*expected_spans.items()] * 2, strict=True):
        assert [text[span["start"] : span["end"]] for span in row["spans"]] == insults
        assert (row["score"] >= 0.5) == bool(insults)


def test_flags_unseen_suffixes_but_not_benign_compounds(spark):
    rng = random.Random(14)
    known_suffixes = ["".join(pair) for pair in product("aeiou", "bdgklmnrst")]

    def generate_suffixed_text(suffixes: list[str]) -> str:
        return " ".join(
            f"{generate_text(rng, 15)} grobbelz{suffix}" for suffix in suffixes
        )

    def generate_compounds() -> list[str]:
        return ["".join(rng.choices(known_suffixes, k=3)) for _ in range(3)]

    texts = [generate_suffixed_text(generate_compounds()) for _ in range(150)]
    texts += [generate_suffixed_text(rng.sample(known_suffixes, 3)) for _ in range(20)]
    labels = create_labels_df(spark, [(i, int(i >= 150)) for i in range(len(texts))])
    model = toxicity.fit_toxicity_model(corpus(spark, texts), labels)
    test_df = corpus(
        spark,
        [
            generate_suffixed_text(["yx", "yz", "yv"]),
            generate_suffixed_text(generate_compounds()),
        ],
    )
    rows = collect_records(toxicity.score_toxicity(test_df, model))
    assert [(row["score"] >= 0.5, len(row["spans"])) for row in rows] == [
        (True, 3),
        (False, 0),
    ]
