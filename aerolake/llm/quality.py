"""Scores text quality with a small byte-level convolutional network in numpy.

The text is read as overlapping chunks of WIDTH bytes that start every STRIDE
bytes, from the first to the last. Each filter gives a chunk the sum of one
learned weight per place and symbol; a symbol is a byte, together with whether
the GRAM bytes that end there stood just before as well, which marks text that
repeats itself. For each filter the strongest chunk of the document counts (max
pooling), and a logistic unit combines them into the probability of good text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.labelled import flat_texts, labelled_sample, logistic, scored
from aerolake.llm.text import documents_of

WIDTH = 8
STRIDE = 4
FILTERS = 16
SYMBOLS = 512
#: A repeat is the same GRAM bytes at most NEAR bytes earlier.
GRAM = 6
NEAR = 40

SAMPLE_SIZE = 6000
STEPS = 750


def symbols_of(content: np.ndarray) -> np.ndarray:
    """Each byte, plus 256 where the gram that ends there is a near repeat."""
    symbols = content.astype(np.int16)
    if len(content) <= GRAM:
        return symbols
    grams = np.zeros(len(content) - GRAM + 1, np.uint64)
    for place in range(GRAM):
        grams = grams << np.uint64(8) | content[place : place + len(grams)]
    short = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)
    order = np.argsort(short, kind="stable")  # linear for 16 bits; equal grams follow each other in text order
    again = (grams[order[1:]] == grams[order[:-1]]) & (order[1:] - order[:-1] <= NEAR)
    symbols[order[1:][again] + GRAM - 1] += 256
    return symbols


def chunked(texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each padded so that chunks cover it whole, and the first chunk of each text."""
    content, starts = flat_texts(texts)
    lengths = np.diff(starts)
    chunks = np.maximum(-(-(lengths - WIDTH) // STRIDE), 0) + 1
    firsts = np.concatenate([[0], np.cumsum(chunks + WIDTH // STRIDE - 1)])
    symbols = np.zeros(firsts[-1] * STRIDE, np.int16)
    at = np.arange(len(content)) + np.repeat(firsts[:-1] * STRIDE - starts[:-1], lengths)
    symbols[at] = symbols_of(content)
    return symbols, firsts


@dataclass
class Network:
    filters: np.ndarray  # place in the chunk, symbol, filter
    weights: np.ndarray
    bias: float

    def respond(self, symbols: np.ndarray) -> np.ndarray:
        """The response of every filter to every chunk."""
        count = len(symbols) // STRIDE - WIDTH // STRIDE + 1
        out = self.filters[0][symbols[: count * STRIDE : STRIDE]]
        for place in range(1, WIDTH):
            out += self.filters[place][symbols[place :: STRIDE][:count]]
        return out

    def pool(self, responses: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text. The chunks between two texts belong to neither."""
        edges = np.stack([firsts[:-1], firsts[1:] - WIDTH // STRIDE + 1], axis=1).ravel()
        edges = edges[:-1] if edges[-1] >= len(responses) else edges
        return np.maximum.reduceat(responses, edges, axis=0)[::2]

    def score(self, texts: list[str] | pa.Array) -> np.ndarray:
        symbols, firsts = chunked(texts)
        return logistic(np.tanh(self.pool(self.respond(symbols), firsts)) @ self.weights + self.bias)


def train(sample: list[tuple[str, int]], steps: int = STEPS, seed: int = 7) -> Network:
    """Fit the network by Adam on small batches. Only a filter's strongest chunk has a gradient."""
    draw = np.random.default_rng(seed)
    net = Network(
        draw.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
        draw.normal(0, 0.5, FILTERS).astype(np.float32),
        0.0,
    )
    if not sample:
        return net
    batches = [sample[i : i + 64] for i in range(0, len(sample), 64)]
    ready = [(*chunked([t for t, _ in b]), np.array([y for _, y in b], np.float32)) for b in batches]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.weights, np.zeros(1, np.float32))]
    for step in range(1, steps + 1):
        rate = 0.02 * (1 - (step - 1) / steps)
        if step % len(ready) == 1 or len(ready) == 1:
            turn = iter(draw.permutation(len(ready)))
        symbols, firsts, target = ready[next(turn)]
        responses = net.respond(symbols)
        pooled = np.tanh(net.pool(responses, firsts))
        error = (logistic(pooled @ net.weights + net.bias) - target) / len(target)
        through = error[:, None] * net.weights * (1 - pooled**2)
        gradient = np.zeros_like(net.filters)
        for text in range(len(target)):
            best = firsts[text] + responses[firsts[text] : firsts[text + 1] - WIDTH // STRIDE + 1].argmax(axis=0)
            for place in range(WIDTH):
                np.add.at(gradient[place], (symbols[best * STRIDE + place], np.arange(FILTERS)), through[text])
        moves = []
        for (mean, square), slope in zip(state, (gradient, pooled.T @ error, np.array([error.sum()])), strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            moves.append(rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6))
        net.filters -= moves[0]
        net.weights -= moves[1]
        net.bias -= float(moves[2][0])
    return net


def train_quality(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Network:
    """Learn from labels (doc_id, quality: 1 good, 0 bad) of at most sample_size documents."""
    return train(labelled_sample(docs, labels, "quality", sample_size))


def score_quality(docs: DataFrame, net: Network, *carried: str) -> DataFrame:
    """doc_id, the carried columns and score, the probability of good text. Null texts count as empty."""
    return scored(documents_of(docs, *carried), net)
