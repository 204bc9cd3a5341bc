"""A small convolutional neural network for binary text classification.

Filters of several widths are convolved over the hashed word embeddings of the whole text, and their
max-pooled activations feed a logistic output (Kim, 2014). A discriminative word or phrase therefore
has the same effect at any text length. Each filter keeps its top k activations (k-max pooling;
Kalchbrenner et al., 2014), so the network can also learn to tolerate one borderline word but flag
several.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from curbline.llm import arrays
from curbline.llm.word_hashing import ROWS_PER_WORD, HashedTexts

_POSITIONS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    An embedding row whose G statistic is at least ``min_evidence`` is initialised with a bias
    towards one label: its log-count ratio multiplied by ``leaning_scale``.
    """

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima_per_filter: int = 8
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.007
    embedding_rate: float = 0.5
    min_evidence: float = 14.0
    leaning_scale: float = 0.1
    seed: int = 0


@dataclass
class TextCnn:
    """Model weights. Narrow filters are zero-padded to the width of the widest filter.

    ``output`` has one row per filter, holding the weights of its top k activations in ascending order.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """Width of the widest filter, in words."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def score(self, texts: HashedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words, bounds = self._lay_out(texts)
        vectors = self._embed(texts.rows)
        k = self.output.shape[1]
        pooled = np.zeros((len(texts), *self.output.shape), self.output.dtype)
        for start in range(0, bounds[-1], _POSITIONS_AT_ONCE):
            end = min(start + _POSITIONS_AT_ONCE, bounds[-1])
            activations = self._respond(
                self._windows(vectors, words[start : end + self.width - 1])
            )
            for text_index in range(
                bounds.searchsorted(start, "right") - 1, bounds.searchsorted(end)
            ):
                text_activations = activations[
                    :,
                    max(bounds[text_index] - start, 0) : bounds[text_index + 1] - start,
                ]
                pooled[text_index] = np.partition(
                    np.hstack([pooled[text_index], text_activations]), -k
                )[:, -k:]
        return self._probabilities(np.sort(pooled))

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> tuple[dict, tuple]:
        """Return mean log loss gradients: dense weights by name, embeddings as (rows, values)."""
        words, bounds = self._lay_out(texts)
        unique_words, words = np.unique(words, return_inverse=True)
        rows = texts.rows[unique_words]
        windows = self._windows(self._embed(rows), words)
        activations = self._respond(windows)
        k = self.output.shape[1]
        top_indices = [
            start + activations[:, start:end].argpartition(-k)[:, -k:]
            for start, end in pairwise(bounds)
        ]
        top_indices = np.stack(top_indices)
        top_values = np.take_along_axis(activations[None], top_indices, axis=2)
        top_indices = np.take_along_axis(top_indices, top_values.argsort(), axis=2)
        pooled = np.maximum(np.sort(top_values), 0)
        logit_grads = (self._probabilities(pooled) - labels) / len(texts)
        activation_grads = (
            logit_grads[:, None, None] * self.output * (pooled > 0)
        ).astype(self.filters.dtype)
        dense_grads = {
            "output": np.tensordot(logit_grads, pooled, 1),
            "output_bias": logit_grads.sum(),
            "filters": np.einsum(
                "tfk,tfkw->fw", activation_grads, windows[top_indices]
            ),
            "filter_bias": activation_grads.sum(axis=(0, 2)),
        }
        window_words = words[top_indices[..., None] + np.arange(self.width)].ravel()
        window_grads = (activation_grads[..., None] * self.filters[:, None, :]).reshape(
            len(window_words), -1
        )
        active_words, inverse = np.unique(window_words, return_inverse=True)
        word_grads = np.stack(
            [np.bincount(inverse, column) for column in window_grads.T], axis=1
        )
        return dense_grads, (
            rows[active_words],
            word_grads[:, None].astype(self.embeddings.dtype),
        )

    def _lay_out(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate texts, padded so no window spans two texts and empty texts can be pooled."""
        padding = np.zeros(max(self.width, self.output.shape[1]), np.int32)
        parts = (part for text in texts.words for part in (padding, text))
        words = np.concatenate([*parts, padding[: self.width - 1]])
        return words, arrays.lengths_to_bounds(
            [len(text) + len(padding) for text in texts.words]
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _windows(self, vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
        vectors = vectors.take(words, axis=0)
        n_windows = len(words) - self.width + 1
        return np.hstack(
            [vectors[offset : offset + n_windows] for offset in range(self.width)]
        )

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.T + self.filter_bias[:, None]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.output).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.output_bias
        return 0.5 + 0.5 * np.tanh(logits / 2)


def train(texts: HashedTexts, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Train a model on minibatches, using Adam for dense weights and sparse SGD for embeddings.

    If either label is missing, training is skipped and every text scores the smoothed label mean.
    """
    rng = np.random.default_rng(settings.seed)
    model, filter_mask = _init_model(
        _log_count_ratios(texts, labels, settings), labels, settings, rng
    )
    if len(np.unique(labels)) < 2:
        return model
    moments = {}
    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(texts), size=settings.batch_texts)
        dense_grads, (active_rows, word_grads) = model.gradients(
            texts.take(batch), labels[batch]
        )
        dense_grads["filters"] *= filter_mask
        lr_decay = 1 - (step - 1) / settings.steps
        for name, gradient in dense_grads.items():
            mean, mean_square = moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.99 * mean_square + 0.01 * gradient**2
            moments[name] = mean, mean_square
            direction = (
                mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-3)
            )
            getattr(model, name)[...] -= lr_decay * settings.learning_rate * direction
        np.subtract.at(
            model.embeddings,
            active_rows,
            lr_decay * settings.embedding_rate * word_grads,
        )
        model.embeddings[0] = 0
    return model


def _init_model(
    log_ratios: np.ndarray,
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return the initial model and a mask of each filter's trainable weights."""
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    embeddings[:, 0] = log_ratios
    fan_in = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    filter_mask = np.arange(fan_in.max()) < fan_in[:, None]
    filters = (
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in[:, None])
    ).astype(np.float32)
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    bias = np.zeros(len(filters), np.float32)
    output = np.zeros((len(filters), settings.maxima_per_filter), np.float32)
    return (
        TextCnn(embeddings, filters, bias, output, np.array(prior, np.float32)),
        filter_mask,
    )


def _log_count_ratios(
    texts: HashedTexts, labels: np.ndarray, settings: CnnSettings
) -> np.ndarray:
    """Return each embedding row's scaled log-count ratio, or 0 where it is not significant.

    Pooling propagates gradients to only a few windows per filter, so random embeddings would lock
    onto arbitrary words. This initialisation favours discriminative words and leaves unseen words
    at zero.
    """
    counts = np.zeros((2, settings.buckets), np.float32)
    for words, label in zip(texts.words, labels):
        counts[label, texts.rows[words].ravel()] += 1
    class_priors = ((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2))[:, None]
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_negative, log_positive = np.log(counts / class_priors + 1)
    return (
        np.where(g_statistic >= settings.min_evidence, log_positive - log_negative, 0)
        * settings.leaning_scale
    )
