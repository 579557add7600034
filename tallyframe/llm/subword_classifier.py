"""A fastText-style text classifier: mean-pooled character n-gram embeddings followed by a linear softmax layer.

An out-of-vocabulary spelling of a word still shares most of its n-grams with the usual one. See Joulin, Grave,
Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyframe.llm.batches import slice_by_bytes
from tallyframe.llm.ragged import lengths_to_bounds, concat_ranges, row_sums
from tallyframe.llm.subwords import Spellings
from tallyframe.llm.words import Words

HASH_BITS = 20
NGRAM_ORDERS = range(3, 9)
DIMENSIONS = 8
N_STEPS = 120
LEARNING_RATE = 0.1
WEIGHT_DECAY = 5e-5
# Mean pooling dilutes a text's few informative n-grams by about this factor, so scale their vectors to compensate.
VECTOR_SCALE = 300.0
# Pseudo-count, in documents, for smoothing each n-gram's class distribution toward the class priors.
PRIOR_DOCUMENTS = 4.0
# Adam's beta1, beta2 and epsilon, from Kingma and Ba, "Adam: a method for stochastic optimization" (2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class Bags:
    """Bag-of-n-grams features in two levels (text to words, word to n-grams), storing each distinct word only once."""

    codes: np.ndarray
    text_bounds: np.ndarray
    ngrams: np.ndarray
    word_bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        words = Words.of(texts)
        vocab_chunks = [
            words.vocabulary[rows] for rows in slice_by_bytes(words.vocabulary, 1 << 18)
        ] or [words.vocabulary]
        ngrams, bounds = zip(
            *(
                Spellings.of(chunk, "LMN").ngrams(NGRAM_ORDERS, HASH_BITS)
                for chunk in vocab_chunks
            )
        )
        counts = np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
        sizes = row_sums(counts[words.codes], words.bounds).clip(1)
        return cls(
            words.codes,
            words.bounds,
            np.concatenate(ngrams),
            lengths_to_bounds(counts),
            sizes,
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average each column of `values` (one row per hash bucket) over each text's n-grams."""
        by_word = (
            row_sums(column.take(self.ngrams), self.word_bounds) for column in values.T
        )
        return np.column_stack(
            [
                row_sums(sums.take(self.codes), self.text_bounds) / self.sizes
                for sums in by_word
            ]
        )

    def spread(self, values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Apply the transpose of `means`: distribute each column of `values` (one row per text) over the buckets."""
        n_words = np.diff(self.text_bounds)
        n_ngrams = np.diff(self.word_bounds)
        by_word = (
            np.bincount(self.codes, np.repeat(column, n_words), len(n_ngrams))
            for column in values.T / self.sizes
        )
        return np.column_stack(
            [
                np.bincount(self.ngrams, np.repeat(sums, n_ngrams), n_buckets)
                for sums in by_word
            ]
        )

    def text_counts(self, labels: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the document frequency of each bucket in each class."""
        counts = np.zeros((n_classes, 1 << HASH_BITS), np.int32)
        n_ngrams = np.diff(self.word_bounds)
        for label, codes in zip(labels, np.split(self.codes, self.text_bounds[1:-1])):
            counts[label][
                self.ngrams[concat_ranges(self.word_bounds[codes], n_ngrams[codes])]
            ] += 1
        return counts.T

    def restricted(self, is_selected: np.ndarray) -> "Bags":
        """Keep only the selected buckets, reindexed, and words containing them. Dropped n-grams still count in `sizes`."""
        ngram_mask = is_selected[self.ngrams]
        word_bounds = np.searchsorted(np.flatnonzero(ngram_mask), self.word_bounds)
        word_mask = (np.diff(word_bounds) > 0)[self.codes]
        text_bounds = np.searchsorted(np.flatnonzero(word_mask), self.text_bounds)
        ngrams = (np.cumsum(is_selected) - 1)[self.ngrams[ngram_mask]]
        return Bags(self.codes[word_mask], text_bounds, ngrams, word_bounds, self.sizes)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: one embedding per n-gram bucket, plus the softmax layer's weights and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities of shape (n_texts, n_classes). Texts without n-grams use only the biases."""
        return _softmax(
            Bags.of(texts).means(self.embeddings @ self.weights) + self.biases
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bucket_relevance(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far its class distribution diverges from the priors.

    Smoothing keeps the score near 0 for rare buckets.
    """
    posteriors = (counts + PRIOR_DOCUMENTS * priors) / (
        counts.sum(axis=1, keepdims=True) + PRIOR_DOCUMENTS
    )
    normalized_kl = (posteriors * np.log(posteriors / priors)).sum(axis=1) / -np.log(
        priors.min()
    )
    return normalized_kl**2


def train(
    texts: pa.Array, labels: np.ndarray, n_classes: int, seed: int
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer with Adam on a class-balanced cross-entropy loss.

    There are far more n-grams than texts, so rare n-grams could memorize the labels. To limit overfitting, each
    embedding's updates are scaled by its n-gram's relevance, and embeddings with negligible relevance stay zero.
    """
    bags = Bags.of(texts)
    targets = np.eye(n_classes)[labels]
    priors = (targets.sum(axis=0) + 1) / (len(labels) + n_classes)
    relevance = _bucket_relevance(bags.text_counts(labels, n_classes), priors)
    is_selected = relevance > 1e-3
    bags = bags.restricted(is_selected)
    scales = VECTOR_SCALE * relevance[is_selected, None]

    vectors = np.zeros((len(scales), DIMENSIONS))
    biases = np.log(priors)
    weights = np.random.default_rng(seed).normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, n_classes)
    )
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (vectors, weights, biases)
    ]
    sample_weights = 1 / (n_classes * targets.sum(axis=0)[labels, None])
    for step in range(1, N_STEPS + 1):
        errors = sample_weights * (
            _softmax(bags.means(scales * (vectors @ weights)) + biases) - targets
        )
        bucket_errors = scales * bags.spread(errors, len(scales))
        gradients = (
            bucket_errors @ weights.T + WEIGHT_DECAY * vectors,
            vectors.T @ bucket_errors + WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        )
        step_size = (
            LEARNING_RATE * np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        )
        for (param, first_moment, second_moment), gradient in zip(
            adam_state, gradients
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)

    embeddings = np.zeros((1 << HASH_BITS, DIMENSIONS), np.float32)
    embeddings[is_selected] = scales * vectors
    return SubwordClassifier(embeddings, weights.astype(np.float32), biases)
