"""Training of the linear-chain CRF in ``kernels.chain`` on a bounded sample of token sequences."""

import numpy as np
import pyarrow as pa

from tradeloom.llm.fitting import minimise
from tradeloom.llm.kernels import chain
from tradeloom.llm.kernels.texts import Items, lengths_to_offsets, parent_indices

MIN_WEIGHT = 1e-3
# Fraction of training tokens masked to a stem or root, to simulate unseen forms of known words.
STEM_ONLY_SHARE = 0.3
# A visible prefix longer than the longest stem also exposes the token's root features.
VISIBLE_PREFIX_LENGTH = max(chain.STEM_LENGTHS) + 1
# Parameter layout: bias, transition weight, a fixed zero for masked features, then feature weights.
BIAS, COUPLING, HIDDEN, FIRST_WEIGHT = range(4)


def _mask_suffixes(
    codes: np.ndarray, mask_rate: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Randomly mask suffixes; return token form ids and each form's word id and visible length."""
    lengths = np.array([np.inf, *chain.STEM_LENGTHS, VISIBLE_PREFIX_LENGTH])
    rng = np.random.default_rng(0)
    is_masked = rng.random(len(codes)) < mask_rate
    length_indices = is_masked * rng.integers(1, len(lengths), len(codes))
    forms, form_ids = np.unique(
        codes * len(lengths) + length_indices, return_inverse=True
    )
    return form_ids, forms // len(lengths), lengths[forms % len(lengths)]


def _required_prefix_length(stop: int | None) -> float:
    """Return the visible prefix length required by a feature that ends at ``stop``."""
    if stop is None:
        return np.inf
    return stop if stop > 0 else VISIBLE_PREFIX_LENGTH


class CrfLikelihood:
    """CRF likelihood over rows of ``tokens``, ``tags``, ``somewhere`` and ``weight``.

    Rows flagged ``somewhere`` are weakly labelled: at least one unspecified token is toxic. The
    all-clean tag sequence scores 0, so the probability of such a row is ``1 - 1 / Z``.
    """

    def __init__(self, sample: pa.Table, stem_only_share: float = STEM_ONLY_SHARE):
        sequences = sample["tokens"].combine_chunks()
        words = sequences.flatten().dictionary_encode()
        self.rows = parent_indices(sequences.value_lengths().to_numpy())
        self.weights = sample["weight"].to_numpy()
        self.somewhere = sample["somewhere"].to_numpy()
        form_ids, form_to_word, visible_lengths = _mask_suffixes(
            words.indices.to_numpy(), stem_only_share
        )
        self.chains = chain.Chains(
            Items(self.rows, form_ids, words.dictionary.take(form_to_word))
        )

        tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.tagged = tags * (self.weights * ~self.somewhere)[self.rows]
        self.joined = self.tagged * (np.roll(tags, 1) & self.chains.continues)

        # Prune features seen on only one clean token: they are the majority but add little signal.
        support = self._per_form(1 + (tags | self.somewhere[self.rows]))
        template_features = zip(
            chain.FEATURE_TEMPLATES,
            chain.extract_template_features(words.dictionary),
            strict=True,
        )
        self.strings = []
        self.bounds = [FIRST_WEIGHT]
        param_indices = []
        for (offset, _, stop), strings in template_features:
            features = strings.dictionary_encode()
            is_visible = visible_lengths >= _required_prefix_length(stop)
            feature_ids = features.indices.to_numpy()[form_to_word]
            has_support = np.bincount(feature_ids, support[offset] * is_visible) > 1
            feature_to_param = self.bounds[-1] + lengths_to_offsets(has_support)
            param_indices.append(
                np.where(
                    is_visible & has_support[feature_ids],
                    feature_to_param[feature_ids],
                    HIDDEN,
                )
            )
            self.strings.append(features.dictionary.filter(has_support))
            self.bounds.append(self.bounds[-1] + has_support.sum())
        self.places = np.stack(param_indices)

    def _per_form(self, per_token: np.ndarray) -> dict[int, np.ndarray]:
        """For each context offset, sum token values grouped by the form at that offset."""
        return {
            offset: np.bincount(form_ids, per_token, self.chains.n_words + 1)[:-1]
            for offset, form_ids in self.chains.codes.items()
        }

    def totals(self, per_token: np.ndarray, per_pair: np.ndarray) -> np.ndarray:
        """For each parameter, sum the values of the tokens or adjacent pairs it applies to."""
        per_form = self._per_form(per_token)
        values = np.concatenate(
            [per_form[offset] for offset, _, _ in chain.FEATURE_TEMPLATES]
        )
        sums = np.bincount(self.places.ravel(), values, self.bounds[-1])
        sums[:FIRST_WEIGHT] = per_token.sum(), per_pair.sum(), 0
        return sums

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted negative log-likelihood and its gradient at ``params``."""
        params = params.copy()
        params[HIDDEN] = 0
        emissions = self.chains.emissions(params[BIAS], list(params[self.places]))
        token_marginals, pair_marginals, log_z = self.chains.forward_backward(
            emissions, params[COUPLING]
        )
        losses = np.bincount(self.rows, log_z)
        log_z_grads = np.ones(len(self.weights))
        p_any_toxic = -np.expm1(-losses[self.somewhere])
        losses[self.somewhere], log_z_grads[self.somewhere] = (
            -np.log(p_any_toxic),
            1 - 1 / p_any_toxic,
        )
        observed_score = self.tagged @ emissions + self.joined.sum() * params[COUPLING]
        grad_weights = (self.weights * log_z_grads)[self.rows]
        gradient = self.totals(
            grad_weights * token_marginals - self.tagged,
            grad_weights * pair_marginals - self.joined,
        )
        return self.weights @ losses - observed_score, gradient

    def tagger(self, params: np.ndarray) -> chain.Tagger:
        """Build a tagger from ``params``, pruning weights with magnitude below ``MIN_WEIGHT``."""
        template_weights = np.split(params, self.bounds)[1:-1]
        keep_masks = [np.abs(weights) >= MIN_WEIGHT for weights in template_weights]
        return chain.Tagger(
            float(params[BIAS]),
            float(params[COUPLING]),
            [
                strings.filter(mask)
                for strings, mask in zip(self.strings, keep_masks, strict=True)
            ],
            [
                weights[mask]
                for weights, mask in zip(template_weights, keep_masks, strict=True)
            ],
        )


def fit_crf(sample: pa.Table, l2_penalty: float, iterations: int) -> chain.Tagger:
    """Maximise the L2-regularised ``CrfLikelihood``. An empty sample yields a no-op tagger."""
    if not len(sample):
        empty_features = [pa.array([], pa.string()) for _ in chain.FEATURE_TEMPLATES]
        return chain.Tagger(
            -chain.MAX_LOG_ODDS,
            0.0,
            empty_features,
            [np.zeros(0) for _ in empty_features],
        )
    likelihood = CrfLikelihood(sample)
    positive_weights = likelihood.tagged
    token_weights = likelihood.weights[likelihood.rows]
    # Precondition: frequent features have higher curvature, so scale them down to converge evenly.
    scale = (
        1
        + likelihood.totals(
            0.1 * positive_weights + 1e-4 * token_weights, 0.1 * likelihood.joined
        )
    ) ** -0.5

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scale
        loss, gradient = likelihood.loss(params)
        params[BIAS] = 0
        return (
            loss + l2_penalty * (params @ params) / 2,
            (gradient + l2_penalty * params) * scale,
        )

    initial_params = np.zeros(len(scale))
    initial_params[BIAS] = (
        np.log(
            (positive_weights.sum() + 0.5)
            / ((token_weights - positive_weights).sum() + 0.5)
        )
        / scale[BIAS]
    )
    return likelihood.tagger(minimise(objective, initial_params, iterations) * scale)
