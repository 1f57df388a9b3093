"""Scores toxicity with a linear classifier over character n-grams, weighted by naive Bayes.

Texts are read as the sets of their n-grams of ORDERS bytes, A-Z in lower case,
hashed to 2**LOG2_BUCKETS features. Each feature is scaled by its naive Bayes
log-count ratio, how much likelier it is in toxic than in other texts, and a
logistic regression learns a weight for each scaled feature.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.labelled import flat_texts, labelled_sample, logistic, scored
from aerolake.llm.text import documents_of

ORDERS = (3, 4, 5)
LOG2_BUCKETS = 20
#: Features whose log-count ratio is nearer to 0 say little and get no weight.
LEAST_RATIO = 1.5

SAMPLE_SIZE = 6000
#: Texts of one training step, and the number of steps, which go through the sample in turn.
BATCH_TEXTS = 500
STEPS = 150

LOWER = np.array([b + 32 if chr(b) in string.ascii_uppercase else b for b in range(256)], np.uint8)


def grams(content: np.ndarray, order: int) -> np.ndarray:
    """The feature of the n-gram that starts at each byte."""
    count = max(len(content) - order + 1, 0)
    code = np.zeros(count, np.uint64)
    for place in range(order):
        code = code << np.uint64(8) | content[place : place + count]
    mixed = (code + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - LOG2_BUCKETS)).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once. Sorting beats the hash table of np.unique on millions of numbers."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def features(texts: list[str] | pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features, each pair once, sorted; only features marked in wanted, if given."""
    content, starts = flat_texts(texts)
    content = LOWER[content]
    pairs = []
    for order in ORDERS:
        found = grams(content, order)
        at = np.arange(len(found)) if wanted is None else np.flatnonzero(wanted[found])
        text = np.searchsorted(starts, at, "right") - 1
        whole = at + order <= starts[text + 1]  # not across the end of a text
        pairs.append(text[whole] << LOG2_BUCKETS | found[at[whole]])
    pairs = distinct(np.concatenate(pairs))
    return pairs >> LOG2_BUCKETS, pairs & ((1 << LOG2_BUCKETS) - 1)


@dataclass
class Classifier:
    weights: np.ndarray  # of each feature, its log-count ratio included
    bias: float

    def score(self, texts: list[str] | pa.Array) -> np.ndarray:
        text, feature = features(texts, self.weights != 0)
        return logistic(np.bincount(text, self.weights[feature], len(texts)) + self.bias)


def train(sample: list[tuple[str, int]], steps: int = STEPS) -> Classifier:
    """Fit on (text, 1 if toxic), in batches of BATCH_TEXTS in the order given."""
    size = 1 << LOG2_BUCKETS
    target = np.array([label for _, label in sample], np.float64)
    if not 0 < target.sum() < len(target):
        return Classifier(np.zeros(size, np.float32), float(20 * target[:1].sum() - 10))
    batches, counts = [], np.zeros((2, size))
    for first in range(0, len(sample), BATCH_TEXTS):
        wanted = target[first : first + BATCH_TEXTS]
        text, feature = (x.astype(np.int32) for x in features([t for t, _ in sample[first : first + BATCH_TEXTS]]))
        batches.append((wanted, text, feature))
        toxic = np.bincount(feature, wanted[text], size)
        counts += [np.bincount(feature, minlength=size) - toxic, toxic]
    shares = (counts + 1) / (np.array([[(target == 0).sum()], [target.sum()]]) + 2)
    ratio = np.log(shares[1] / shares[0])
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts.sum(axis=0) < 3)] = 0

    used = np.flatnonzero(ratio)
    scale, place = ratio[used], np.cumsum(ratio != 0) - 1
    batches = [(y, text[ratio[f] != 0], place[f[ratio[f] != 0]]) for y, text, f in batches]
    weights, bias = np.full(len(used), 0.02), float(np.log(target.mean() / (1 - target.mean())))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        y, text, feature = batches[step % len(batches)]
        error = (logistic(np.bincount(text, (weights * scale)[feature], len(y)) + bias) - y) / len(y)
        slope = np.append(np.bincount(feature, error[text], len(used)) * scale + 1e-5 * weights, error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = 0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    learned = np.zeros(size, np.float32)
    learned[used] = weights * scale
    return Classifier(learned, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Classifier:
    """Learn from labels (doc_id, toxic: 0 or 1) of at most sample_size documents."""
    return train(labelled_sample(docs, labels, "toxic", sample_size))


def score_toxicity(docs: DataFrame, classifier: Classifier, *carried: str) -> DataFrame:
    """doc_id, the carried columns and score, the probability of toxic text. Null texts count as empty."""
    return scored(documents_of(docs, *carried), classifier)
