"""A small convolutional text classifier (Kim 2014) over hashed words.

Each word and its stem are hashed, and each hash has an embedding with two channels: a static channel
holding the hash's smoothed log-odds, and a trainable one. Filters of several widths are convolved over
the words, each filter's top activations across the whole text are kept (k-max pooling, Kalchbrenner
et al. 2014), and a logistic output layer converts them to a probability. One strongly scoring phrase
therefore counts as much in a long text as in a short one, and several weaker ones add up. Repeated
occurrences of the same phrase count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from linkloom.llm.arrays import SubstringHasher, WordTokenizer, concat_ranges

STEM_CHARACTERS = 5
HASHES_PER_WORD = 2

_WORD_BATCH_SIZE = 1 << 13
# Additive smoothing: treat each hash as if it also occurred in this many texts with the prior label distribution.
_PRIOR_PSEUDOCOUNT = 12


class HashedTexts(NamedTuple):
    """A batch of texts with one row of hashes per word. Text i is ``words[bounds[i] : bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def join(texts: Sequence[np.ndarray]) -> HashedTexts:
        return HashedTexts(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))

    def split(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.words, self.bounds[1:-1])


class WordHasher:
    """Converts UTF-8 texts to 32-bit hashes of their words and word stems."""

    def __init__(self) -> None:
        self._find = WordTokenizer()
        self._hash = SubstringHasher()

    def __call__(self, texts: pa.Array) -> HashedTexts:
        codes, starts, ends, bounds = self._find(texts)
        hashes = self._hash(
            codes,
            starts[:, None],
            np.stack([ends, np.minimum(ends, starts + STEM_CHARACTERS)], 1),
        )
        # Words use the low 32 bits and stems the high 32, so a short word does not collide with an identical stem.
        hashes[:, 1] >>= np.uint64(32)
        return HashedTexts(hashes.astype(np.uint32), bounds)


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 4
    dimensions: int = 6
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.3
    decay: float = 0.001
    seed: int = 0


class TextNetwork:
    """Convolutional text classifier. Hashes seen in fewer than two training texts share the zero embedding."""

    def __init__(self, hashes: np.ndarray, settings: NetworkSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        channels = HASHES_PER_WORD + settings.dimensions
        self.hashes = pd.Index(hashes)
        self.odds = np.zeros(len(hashes) + 1, np.float32)
        self.embeddings = np.zeros((len(hashes) + 1, settings.dimensions), np.float32)
        self.embeddings[:-1] = rng.normal(0, 0.01, (len(hashes), settings.dimensions))
        self.filters = [
            np.float32(rng.normal(0, 0.1, (w, settings.filters, channels)))
            for w in settings.widths
        ]
        self.weights = np.float32(
            rng.normal(
                0, 0.1, (settings.maxima, settings.filters * len(settings.widths))
            )
        )
        self.centre = np.zeros_like(self.weights)
        self.bias = np.zeros(1, np.float32)
        # Initialise one filter to detect the words with the highest log-odds.
        self.filters[0][0, 0, :HASHES_PER_WORD] = self.weights[:, 0] = 1

    def probabilities(self, texts: HashedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text. A text with no words is treated as one unknown word."""
        token_ids, bounds = self._padded(self._looked_up(texts))
        pooled = np.zeros((*self.weights.shape, len(bounds) - 1), np.float32)
        for start in range(0, bounds[-1], _WORD_BATCH_SIZE):
            batch_ids = token_ids[start : start + _WORD_BATCH_SIZE + self._gap]
            activations = self._convolve(
                self._embed(batch_ids, self.odds.take(batch_ids)).astype(float)
            )
            end = start + activations.shape[1]
            text_slice = slice(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            )
            # The first text may have started in an earlier batch, so include its running maxima in the pooling.
            activations = np.hstack(
                [pooled[:, :, text_slice.start].T, activations], dtype=np.float32
            )
            text_starts = np.append(0, bounds[text_slice][1:] - start + len(pooled))
            pooled[:, :, text_slice] = [
                _max_pool_and_clear(activations, text_starts) for _ in pooled
            ]
        # Round off floating-point noise, which depends on a text's position in the matrix.
        return self._decide(pooled).round(9)

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        settings: NetworkSettings,
    ) -> TextNetwork:
        """Minimise the weighted log loss, using Adam for the filters and output layer and SGD for the embeddings."""
        hashes, positives, negatives = _count_document_frequencies(texts, labels)
        network = cls(hashes, settings)
        prior = (labels.sum() + 1) / (len(labels) + 2)
        network.odds[:-1] = _log_odds(positives, negatives, prior)
        network.bias[:] = np.log(prior / (1 - prior))
        if labels.all() or not labels.any():
            return network

        # Use leave-one-out log-odds to avoid target leakage, so training texts are encoded like unseen ones.
        log_odds_by_label = np.zeros((2, len(hashes) + 1), np.float32)
        log_odds_by_label[0, :-1] = _log_odds(
            positives, np.maximum(negatives - 1, 0), prior
        )
        log_odds_by_label[1, :-1] = _log_odds(
            np.maximum(positives - 1, 0), negatives, prior
        )
        rng = np.random.default_rng(settings.seed)
        optimizer = _Adam([*network.filters, network.weights, network.bias])
        n_steps = max(
            settings.min_steps, settings.epochs * len(labels) // settings.batch_texts
        )
        for step in range(n_steps):
            batch, lr_scale = (
                rng.integers(len(labels), size=settings.batch_texts),
                1 - step / n_steps,
            )
            token_ids, bounds = network._padded(
                network._looked_up(HashedTexts.join([texts[i] for i in batch]))
            )
            token_labels = np.pad(
                np.repeat(labels[batch], np.diff(bounds)), (0, network._gap)
            )
            inputs = network._embed(
                token_ids, log_odds_by_label[token_labels[:, None], token_ids]
            )
            pooled, max_positions = network._pool(inputs, bounds)
            network.centre += (pooled.mean(axis=2) - network.centre) * max(
                1 / (step + 1), 0.05 * lr_scale
            )
            errors = (
                (network._decide(pooled) - labels[batch])
                * sample_weights[batch]
                / sample_weights[batch].sum()
            )
            gradients, positions, input_gradients = network._backpropagate(
                inputs, pooled, max_positions, errors
            )
            for gradient, parameter in zip(gradients[:-1], optimizer.parameters):
                gradient += settings.decay * parameter
            optimizer.step(gradients, settings.rate * lr_scale)
            embedding_update = (
                settings.embedding_rate
                * lr_scale
                * input_gradients[:, None, HASHES_PER_WORD:]
            )
            np.subtract.at(network.embeddings, token_ids[positions], embedding_update)
            network.embeddings[-1] = 0
        return network

    @property
    def _gap(self) -> int:
        return max(map(len, self.filters))

    def _looked_up(self, texts: HashedTexts) -> HashedTexts:
        """Map hashes to embedding table indices. Unknown hashes map to -1, the last row."""
        token_ids = self.hashes.get_indexer(texts.words.ravel()).astype(np.int32)
        return HashedTexts(token_ids.reshape(texts.words.shape), texts.bounds)

    def _padded(self, texts: HashedTexts) -> HashedTexts:
        """Pad each text with unknown words so that no filter spans two texts."""
        bounds = texts.bounds + self._gap * np.arange(len(texts.bounds))
        token_ids = np.full((bounds[-1] + self._gap, HASHES_PER_WORD), -1)
        token_ids[concat_ranges(bounds[:-1] + self._gap, np.diff(texts.bounds))] = (
            texts.words
        )
        return HashedTexts(token_ids, bounds)

    def _embed(self, token_ids: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                log_odds,
                sum(self.embeddings.take(column, axis=0) for column in token_ids.T),
            ]
        )

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Return each filter's activation at every position except the trailing padding."""
        count = len(inputs) - self._gap
        return np.vstack(
            [
                sum(tap @ inputs[i : i + count].T for i, tap in enumerate(kernel))
                for kernel in self.filters
            ]
        )

    def _pool(
        self, inputs: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-max pooled activations and their positions, both indexed by rank, filter and text."""
        activations = self._convolve(inputs)
        pooled = []
        max_positions = []
        for _ in self.weights:
            max_positions.append(
                [
                    start + activations[:, start:end].argmax(axis=1)
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
            pooled.append(_max_pool_and_clear(activations, bounds[:-1]))
        return np.array(pooled), np.swapaxes(max_positions, 1, 2)

    def _decide(self, pooled: np.ndarray) -> np.ndarray:
        logits_by_rank = np.einsum(
            "kf,kft->kt", self.weights.astype(float), pooled - self.centre[:, :, None]
        )
        return np.exp(-np.logaddexp(0, -logits_by_rank.mean(axis=0) - self.bias))

    def _backpropagate(
        self,
        inputs: np.ndarray,
        pooled: np.ndarray,
        max_positions: np.ndarray,
        errors: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the filter, weight and bias gradients, then the pooled input positions and their gradients."""
        n_widths = len(self.filters)
        pooled_gradients = np.split(
            np.hstack(self.weights[:, :, None] * errors / len(pooled)), n_widths
        )
        gradients, positions, input_gradients = [], [], []
        for kernel, pooled_gradient, starts in zip(
            self.filters, pooled_gradients, np.split(np.hstack(max_positions), n_widths)
        ):
            receptive_field = starts + np.arange(len(kernel))[:, None, None]
            gradients.append(
                np.einsum("ft,wftc->wfc", pooled_gradient, inputs[receptive_field])
            )
            positions.append(receptive_field.ravel())
            input_gradients.append(
                np.einsum("ft,wfc->wftc", pooled_gradient, kernel).reshape(
                    receptive_field.size, -1
                )
            )
        gradients += [
            (pooled - self.centre[:, :, None]) @ errors / len(pooled),
            errors.sum(keepdims=True),
        ]
        return gradients, np.concatenate(positions), np.concatenate(input_gradients)


def _max_pool_and_clear(activations: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each filter's maximum per text, floored at 0, and zero all its occurrences in that text in place."""
    maxima = np.maximum(np.maximum.reduceat(activations, starts, axis=1), 0)
    activations[
        activations
        == np.repeat(maxima, np.diff(starts, append=activations.shape[1]), axis=1)
    ] = 0
    return maxima


def _count_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes found in at least two texts, with their positive and negative document frequencies."""

    def collect_hashes(subset: Iterable[np.ndarray]) -> np.ndarray:
        doc_hashes = np.concatenate(
            [np.empty(0, np.uint32), *(pd.unique(text.ravel()) for text in subset)]
        )
        doc_hashes.sort()
        return doc_hashes

    def count_occurrences(sorted_hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_hashes, hashes, "right") - np.searchsorted(
            sorted_hashes, hashes
        )

    all_hashes = collect_hashes(texts)
    is_duplicate = all_hashes[1:] == all_hashes[:-1]
    hashes = all_hashes[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
    positives = count_occurrences(collect_hashes(compress(texts, labels)))
    return hashes, positives, count_occurrences(all_hashes) - positives


def _log_odds(positives: np.ndarray, negatives: np.ndarray, prior: float) -> np.ndarray:
    return np.log(
        (positives / prior + _PRIOR_PSEUDOCOUNT)
        / (negatives / (1 - prior) + _PRIOR_PSEUDOCOUNT)
    )


class _Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self.parameters = parameters
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for parameter, gradient, (first_moment, second_moment) in zip(
            self.parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
