"""A small byte-level convolutional network that predicts one probability per document.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D convolution,
global max pooling and a hidden layer to produce a logit. The document's logit is the mean over its
chunks, so every byte contributes and the score is normalized for text length.
"""

from dataclasses import astuple, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from indexloom.llm.arrays import expand_ranges, offsets

CHUNK_BYTES = 136
_STRIDE = 128
_PADDING = 256
_EMBEDDING = 8
_FILTER_WIDTH = 4
_FILTERS = 48
_HIDDEN = 32
_POSITIONS = CHUNK_BYTES - _FILTER_WIDTH + 1
_CHUNKS_PER_BATCH = 256

_DOCS_PER_BATCH, _CHUNKS_PER_DOC = 48, 2
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02
_LABEL_SMOOTHING = 0.005


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks. Return one row of byte ids per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
    """
    lengths = np.array(list(map(len, texts)), np.int64)
    padded_lengths = np.maximum(lengths, CHUNK_BYTES)
    text_offsets = offsets(padded_lengths)
    byte_ids = np.frombuffer(
        b"".join(text.ljust(CHUNK_BYTES) for text in texts), np.uint8
    ).astype(np.uint16)
    byte_ids[expand_ranges(text_offsets[:-1] + lengths, padded_lengths - lengths)] = (
        _PADDING
    )
    counts = -(-(padded_lengths - CHUNK_BYTES) // _STRIDE) + 1
    starts = np.repeat(text_offsets[:-1], counts) + _STRIDE * expand_ranges(
        np.zeros_like(counts), counts
    )
    starts = np.minimum(starts, np.repeat(text_offsets[1:] - CHUNK_BYTES, counts))
    return sliding_window_view(byte_ids, CHUNK_BYTES)[starts], counts


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights, about 20 KB in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights and an all-zero output layer, so every text scores 0.5."""

        def init_weights(n_in: int, n_out: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_in, n_out)).astype(np.float32)

        n_inputs = _FILTER_WIDTH * _EMBEDDING
        return cls(
            embedding=init_weights(_PADDING + 1, _EMBEDDING, 1),
            filters=init_weights(n_inputs, _FILTERS, n_inputs**-0.5),
            filter_bias=np.zeros(_FILTERS, np.float32),
            hidden=init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5),
            hidden_bias=np.zeros(_HIDDEN, np.float32),
            output=np.zeros(_HIDDEN, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train with AdamW on the output of `chunk_texts`. Training is deterministic for a given input and seed."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if not len(labels):
            return network
        network.filter_bias[:] = -network._pool(
            chunks[rng.integers(len(chunks), size=_CHUNKS_PER_BATCH)]
        ).mean(0)
        # Oversample the minority class without fully balancing the classes.
        sample_weights = np.bincount(labels)[labels] ** -0.5
        batches = rng.choice(
            len(labels),
            (n_steps, _DOCS_PER_BATCH),
            p=sample_weights / sample_weights.sum(),
        )
        doc_offsets, weights = offsets(counts), list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            sampled = doc_offsets[batch, None] + rng.integers(
                counts[batch, None], size=(len(batch), _CHUNKS_PER_DOC)
            )
            targets = np.clip(labels[batch], _LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING)
            gradients = astuple(network.gradients(chunks[sampled], targets))
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / n_steps))
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
        return network

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each full text. Requires at least one text."""
        chunks, counts = chunk_texts(texts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        logits = np.concatenate(
            [self._judge(self._pool(batch))[1] for batch in batches]
        )
        return _sigmoid(
            np.add.reduceat(logits, offsets(counts)[:-1], dtype=np.float64) / counts
        )

    def gradients(self, chunks: np.ndarray, targets: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. All documents must have the same number of chunks."""
        byte_ids = chunks.reshape(-1, CHUNK_BYTES)
        windows = sliding_window_view(byte_ids, _FILTER_WIDTH, axis=1)
        inputs = self.embedding.take(windows, axis=0).reshape(
            len(byte_ids), _POSITIONS, -1
        )
        activations = self.filters.T @ inputs.transpose(0, 2, 1)
        max_indices = np.arange(len(byte_ids))[:, None], activations.argmax(axis=2)
        pooled = activations.max(axis=2) + self.filter_bias
        hidden, logits = self._judge(pooled)
        errors = _sigmoid(logits.reshape(len(targets), -1).mean(axis=1)) - targets
        grad_output = np.repeat(errors / len(byte_ids), chunks.shape[1]).astype(
            pooled.dtype
        )
        grad_hidden = grad_output[:, None] * self.output * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        selected_ids = windows[max_indices].ravel()
        return ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(selected_ids, column, _PADDING + 1)
                    for column in grad_inputs.T
                ],
                axis=1,
            ),
            filters=np.einsum("cfi,cf->if", inputs[max_indices], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_output @ hidden,
            output_bias=grad_output.sum(keepdims=True),
        )

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the embedding, convolution and global max pooling to each chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        pooled = np.full((len(chunks), _FILTERS), -np.inf, self.filters.dtype)
        for start in range(0, _POSITIONS * _EMBEDDING, _EMBEDDING):
            np.maximum(
                pooled,
                embedded[:, start : start + len(self.filters)] @ self.filters,
                out=pooled,
            )
        return pooled + self.filter_bias

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
