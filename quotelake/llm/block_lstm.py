"""A bidirectional LSTM that separates main content from boilerplate, based on Leonhardt, Anand and Khosla (2020).

Each leaf is represented by the sum of its tag path embeddings, the mean of its hashed word embeddings and a few
shape features. One LSTM runs forward over the page and one backward, so every label depends on the whole page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

from quotelake.llm.html_blocks import Leaf

PATH_SLOTS, PATH_WIDTH = 2**14, 12
WORD_SLOTS, WORD_WIDTH = 2**12, 4
SHAPE_WIDTH, HIDDEN = 5, 24
INPUT_WIDTH = PATH_WIDTH + WORD_WIDTH + SHAPE_WIDTH
# Learning rate per parameter group. The word rate is low so that a rare word can't dominate its block's label.
LEARNING_RATES = {"paths": 0.05, "words": 0.002, "gates": 0.01, "output": 0.02}
# Maximum leaves per batch, including padding. Pages of similar length are batched together.
BATCH_LEAVES = 16_384


class TokenBags(NamedTuple):
    """Flattened hashed tokens for a sequence of leaves, with the token count per leaf. No bag is empty."""

    slots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[list[bytes]], num_buckets: int) -> TokenBags:
        hashes = np.fromiter(
            (crc32(token) for bag in tokens for token in bag), np.uint32
        )
        return cls(
            (hashes % num_buckets).astype(np.uint16),
            np.array([len(bag) for bag in tokens], np.int64),
        )

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            embeddings[self.slots], np.cumsum(self.sizes) - self.sizes
        )

    def gradient(self, embeddings: np.ndarray, grad_sums: np.ndarray) -> np.ndarray:
        columns = np.repeat(grad_sums, self.sizes, axis=0).T
        return np.column_stack(
            [np.bincount(self.slots, column, len(embeddings)) for column in columns]
        ).astype(embeddings.dtype)


class PageVectors(NamedTuple):
    paths: TokenBags
    words: TokenBags
    shapes: np.ndarray

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> PageVectors:
        paths = [
            [token.encode() for token in (*sorted(leaf.path), f"{leaf.tag}>")]
            for leaf in leaves
        ]
        words = [leaf.text.encode().lower().split() for leaf in leaves]
        shapes = np.array(
            [_shape_features(leaf) for leaf in leaves], np.float32
        ).reshape(-1, SHAPE_WIDTH)
        return cls(
            TokenBags.of(paths, PATH_SLOTS), TokenBags.of(words, WORD_SLOTS), shapes
        )


def _shape_features(leaf: Leaf) -> tuple[float, ...]:
    """Return log length, link density, an end-of-sentence flag, distance from the previous leaf and a bias term."""
    length = len(leaf.text)
    return (
        math.log(min(length, 1000) / 60) / 2,
        leaf.linked / length,
        leaf.text[-1] in ".!?",
        min(leaf.climb, 4) / 2,
        1,
    )


class _Batch:
    """A batch of pages. ``cells`` indexes each leaf into a padded (step, direction, page) grid, once per direction."""

    def __init__(self, pages: Sequence[PageVectors]) -> None:
        paths, words, shapes = zip(*pages)
        self.paths, self.words = (
            TokenBags(*map(np.concatenate, zip(*bags))) for bags in (paths, words)
        )
        self.shapes = np.concatenate(shapes)
        lengths = np.array([len(shape) for shape in shapes])
        page_index = np.repeat(np.arange(len(pages)), lengths)
        step = np.arange(len(page_index)) - (np.cumsum(lengths) - lengths)[page_index]
        self.cells = (
            np.array([step, lengths[page_index] - 1 - step]),
            np.array([[0], [1]]),
            page_index,
        )
        self.grid = lengths.max(), 2, len(pages)
        self.page_ends = np.cumsum(lengths)


class BlockLabeller:
    """The BiLSTM classifier. Embeddings are zero-initialized, so class names and words unseen in training add no signal."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def untrained(cls, seed: int = 0) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        weights = {
            "paths": np.zeros((PATH_SLOTS, PATH_WIDTH)),
            "words": np.zeros((WORD_SLOTS, WORD_WIDTH)),
            "gates": rng.normal(0, 0.2, (2, INPUT_WIDTH + HIDDEN, 4 * HIDDEN)),
            "output": rng.normal(0, 0.2, (2, 1, HIDDEN)),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def label(self, pages: Sequence[PageVectors]) -> list[np.ndarray]:
        """Return a boolean mask per page marking the leaves predicted to be main content."""
        labels = [np.zeros(0, bool)] * len(pages)
        for page_indices in _batch_by_length([len(page.shapes) for page in pages]):
            batch = _Batch([pages[i] for i in page_indices])
            is_main = self._logits(self._read(batch)) > 0
            for i, page_labels in zip(
                page_indices, np.split(is_main, batch.page_ends[:-1])
            ):
                labels[i] = page_labels
        return labels

    def fit(
        self,
        examples: Sequence[tuple[PageVectors, np.ndarray]],
        steps: int,
        seed: int = 0,
    ) -> BlockLabeller:
        """Train with Adam and learning rate decay on mini-batches of up to 16 labelled pages of similar length."""
        sorted_examples = sorted(examples, key=lambda example: len(example[1]))
        rng = np.random.default_rng(seed)
        moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            indices = np.clip(
                rng.integers(len(sorted_examples)) + rng.integers(-64, 64, 16),
                0,
                len(sorted_examples) - 1,
            )
            _, gradients = self.loss_and_gradients(
                *zip(*(sorted_examples[i] for i in np.unique(indices)))
            )
            lr_scale = (
                (1 - step / (steps + 1)) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            for name, (first_moment, second_moment) in moments.items():
                first_moment += 0.1 * (gradients[name] - first_moment)
                second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
                self.weights[name] -= (
                    lr_scale
                    * LEARNING_RATES[name]
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-7)
                )
        return self

    def loss_and_gradients(
        self, pages: Sequence[PageVectors], labels: Sequence[np.ndarray]
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the mean cross-entropy over all leaves and its gradients by backpropagation through time."""
        batch = _Batch(pages)
        targets = np.concatenate(labels)
        cache = []
        states = self._read(batch, cache)
        logits = self._logits(states)
        grad_logits = ((_sigmoid(logits) - targets) / len(targets))[:, None]
        grad_states = np.zeros((*batch.grid, HIDDEN), states.dtype)
        grad_states[batch.cells] = grad_logits * self.weights["output"]
        grad_inputs = np.empty((*batch.grid, INPUT_WIDTH), states.dtype)
        grad_gate_weights = np.zeros_like(self.weights["gates"])
        grad_hidden = 0
        grad_cell = 0
        for step, (
            concat_input,
            (in_gate, forget_gate, out_gate),
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(list(enumerate(cache))):
            grad_hidden = grad_hidden + grad_states[step]
            grad_cell = grad_cell + grad_hidden * out_gate * (1 - tanh_cell**2)
            grad_preactivations = np.concatenate(
                [
                    grad_cell * candidate * in_gate * (1 - in_gate),
                    grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                    grad_hidden * tanh_cell * out_gate * (1 - out_gate),
                    grad_cell * in_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            grad_gate_weights += concat_input.swapaxes(1, 2) @ grad_preactivations
            grad_inputs[step], grad_hidden = np.split(
                grad_preactivations @ self.weights["gates"].swapaxes(1, 2),
                [INPUT_WIDTH],
                axis=2,
            )
            grad_cell = grad_cell * forget_gate
        grad_paths, grad_words, _ = np.hsplit(
            grad_inputs[batch.cells].sum(axis=0), [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH]
        )
        return float(np.mean(np.logaddexp(0, logits) - targets * logits)), {
            "paths": batch.paths.gradient(self.weights["paths"], grad_paths),
            "words": batch.words.gradient(
                self.weights["words"], grad_words / batch.words.sizes[:, None]
            ),
            "gates": grad_gate_weights,
            "output": (grad_logits * states).sum(axis=1, keepdims=True),
        }

    def _read(self, batch: _Batch, cache: list | None = None) -> np.ndarray:
        """Return each leaf's hidden state in both directions. ``cache`` collects per-step activations for backprop."""
        gate_weights = self.weights["gates"]
        word_vectors = (
            batch.words.sums(self.weights["words"]) / batch.words.sizes[:, None]
        )
        inputs = np.zeros((*batch.grid, INPUT_WIDTH), gate_weights.dtype)
        inputs[batch.cells] = np.hstack(
            [batch.paths.sums(self.weights["paths"]), word_vectors, batch.shapes]
        )
        states = np.zeros((*batch.grid, HIDDEN), gate_weights.dtype)
        hidden = cell = states[0].copy()
        for step, step_input in enumerate(inputs):
            concat_input = np.concatenate([step_input, hidden], axis=2)
            preactivations = concat_input @ gate_weights
            gates = _sigmoid(preactivations[..., :-HIDDEN])
            candidate = np.tanh(preactivations[..., -HIDDEN:])
            in_gate = gates[..., :HIDDEN]
            forget_gate = gates[..., HIDDEN:-HIDDEN]
            out_gate = gates[..., -HIDDEN:]
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[step] = hidden = out_gate * tanh_cell
            if cache is not None:
                cache.append(
                    (
                        concat_input,
                        (in_gate, forget_gate, out_gate),
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        return states[batch.cells]

    def _logits(self, states: np.ndarray) -> np.ndarray:
        return (states * self.weights["output"]).sum(axis=(0, 2))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _batch_by_length(lengths: Sequence[int]) -> Iterator[list[int]]:
    """Yield the indices of non-empty pages, grouped by length into batches of bounded padded size."""
    remaining = sorted(
        (i for i, length in enumerate(lengths) if length), key=lengths.__getitem__
    )
    while remaining:
        batch_size = max(1, BATCH_LEAVES // lengths[remaining[-1]])
        yield remaining[-batch_size:]
        del remaining[-batch_size:]
