"""Finds licence notices in texts by comparing passages with templates.

A passage is any span of words, within a line or over several. Passage and template
are reduced to their sets of word bigrams, and match when the Dice coefficient,
twice the shared bigrams over the sum of both sizes, reaches a threshold t. That is
so when 2*shared - t*(size of passage + size of template) is not negative. This
margin is a sum over the distinct bigrams of the passage, so a tree of partial sums
gives the best end for every start without comparing all pairs. It also grows with
the template: a licence text counts before the short notice that it quotes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.decontaminate import words_of
from aerolake.llm.license_templates import license_templates
from aerolake.llm.text import documents_of

LEAST_DICE = 0.85

Bigrams = frozenset[tuple[bytes, bytes]]
FOUND_SCHEMA = "doc_id long, notices array<struct<license: string, dice: double, first_line: int, n_lines: int>>"
FOUND_TYPE = pa.list_(
    pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("n_lines", pa.int32())])
)


def bigrams(words: list[bytes]) -> Bigrams:
    return frozenset(zip(words, words[1:], strict=False))


@dataclass(frozen=True)
class Notice:
    """first_line counts from 0; n_lines are the lines that the passage touches."""

    license: str
    dice: float
    first_line: int
    n_lines: int


class BestEnds:
    """Weights of places in a row, and the end at which their sum from the left is highest."""

    NONE = -(1 << 62)

    def __init__(self, places: int) -> None:
        self.leaves = 1 << max(places - 1, 0).bit_length()
        self.total = [0] * (2 * self.leaves)
        self.best = [self.NONE] * (2 * self.leaves)
        self.end = [0] * (2 * self.leaves)

    def put(self, place: int, weight: int | None) -> None:
        """None takes the weight away."""
        total, best, end = self.total, self.best, self.end
        node = place + self.leaves
        total[node], best[node], end[node] = weight or 0, self.NONE if weight is None else weight, place
        while node > 1:
            node >>= 1
            left, right = 2 * node, 2 * node + 1
            total[node] = total[left] + total[right]
            through = total[left] + best[right]
            best[node], end[node] = (through, end[right]) if through > best[left] else (best[left], end[left])

    def highest(self) -> tuple[int, int]:
        return self.best[1], self.end[1]


class Scanner:
    """Compares the passages of one text after the other with fixed templates."""

    def __init__(self, templates: list[tuple[str, str]], least: float = LEAST_DICE) -> None:
        # Of templates with the same bigrams the last name counts, and of equal matches as well.
        named = {grams: name for name, text in sorted(templates) if (grams := bigrams(words_of(text)))}
        self.templates = sorted(((name, grams) for grams, name in named.items()), key=lambda x: (x[0], len(x[1])), reverse=True)
        ratio = Fraction(str(least))
        self.loss, self.gain = ratio.numerator, 2 * ratio.denominator - ratio.numerator
        sizes = np.array([len(grams) for _, grams in self.templates], np.int64)
        #: Shared bigrams that a match has at least, and other ones that it has at most.
        self.needed = -(-self.loss * sizes // self.gain)
        self.spare = (self.gain - self.loss) * sizes // self.loss
        # Words count from 1, so that a pair with an unknown word, 0, is no template's pair.
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, grams in self.templates for g in grams for w in g}), 1)}
        coded = [self.pairs([self.numbers[w] for g in grams for w in g])[::2] for _, grams in self.templates]
        everything = np.concatenate(coded) if coded else np.empty(0, np.int64)
        self.known, place = np.unique(everything, return_inverse=True)
        self.owners = np.repeat(np.arange(len(coded)), sizes)[np.argsort(place, kind="stable")]
        self.heads = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(self.known)))]).astype(np.int64)
        self.coded = [np.searchsorted(self.known, x) for x in coded]

    def pairs(self, numbers: list[int] | np.ndarray) -> np.ndarray:
        numbers = np.asarray(numbers, np.int64)
        return numbers[:-1] * (len(self.numbers) + 1) + numbers[1:]

    def scan(self, text: str) -> list[Notice]:
        """Notices in text order. Of passages that overlap, the one with the highest margin counts, then the first and shortest."""
        words = words_of(text)
        if len(words) < 2 or not len(self.known):
            return []
        pairs = self.pairs(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
        slots = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        slots[self.known[slots] != pairs] = -1
        possible = self.possible(np.unique(slots[slots >= 0]))
        if not len(possible):
            return []
        seen: dict[tuple[bytes, bytes], int] = {}
        grams = [seen.setdefault(gram, len(seen)) for gram in zip(words, words[1:], strict=False)]
        matches = [(-m, first, last, k) for k in possible.tolist() for m, first, last in self.matches(k, grams, slots)]
        spans = self.apart(matches, grams, slots)
        ends = list(accumulate(len(words_of(line)) for line in text.split("\n"))) if spans else []
        found = []
        for first, last, k in spans:
            name, template = self.templates[k]
            passage = bigrams(words[first : last + 2])
            line = bisect_right(ends, first)
            score = 2 * len(passage & template) / (len(passage) + len(template))
            found.append(Notice(name, score, line, bisect_right(ends, last + 1) - line + 1))
        return found

    def possible(self, present: np.ndarray) -> np.ndarray:
        """Templates of which the text holds enough bigrams, wherever they stand."""
        heads, counts = self.heads[present], self.heads[present + 1] - self.heads[present]
        rows = np.repeat(heads - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.flatnonzero(np.bincount(self.owners[rows], minlength=len(self.templates)) >= self.needed)

    def matches(self, k: int, grams: list[int], slots: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(margin, first, last) of the best passage from each place where one begins. Places are those of bigrams."""
        hits = np.flatnonzero(np.isin(slots, self.coded[k]))
        spare = int(self.spare[k])
        wide = np.flatnonzero(np.diff(hits) > spare + 1)
        # No passage reaches over more other bigrams than a match may have; most gaps show that at their beginning.
        cuts = [
            i + 1
            for i, start, end in zip(wide.tolist(), (hits[wide] + 1).tolist(), hits[wide + 1].tolist(), strict=True)
            if len(set(grams[start : start + spare + 1])) > spare or len(set(grams[start:end])) > spare
        ]
        for a, b in zip([0, *cuts], [*cuts, len(hits)], strict=True):
            if b - a >= self.needed[k] and len(np.unique(slots[hits[a:b]])) >= self.needed[k]:
                yield from self.best_ends(k, grams, int(hits[a]), int(hits[b - 1]) + 1, set(hits[a:b].tolist()))

    def best_ends(self, k: int, grams: list[int], start: int, end: int, hits: set[int]) -> Iterator[tuple[int, int, int]]:
        tree, following = BestEnds(end - start), {}
        base = self.loss * len(self.templates[k][1])
        for place in range(end - 1, start - 1, -1):
            # Only the first of equal bigrams counts.
            if (again := following.get(grams[place])) is not None:
                tree.put(again - start, None)
            following[grams[place]] = place
            tree.put(place - start, self.gain if place in hits else -self.loss)
            if place in hits:
                total, last = tree.highest()
                if total >= base:
                    yield total - base, place, start + last

    def apart(self, matches: list[tuple[int, int, int, int]], grams: list[int], slots: np.ndarray) -> list[tuple[int, int, int]]:
        """(first, last, template) of the matches that stay, in text order. One that reaches into a better one is cut before it."""
        heapq.heapify(matches)
        kept: list[tuple[int, int, int]] = []
        while matches:
            _, first, last, k = heapq.heappop(matches)
            at = bisect_right(kept, (first, len(grams), 0))
            if at and kept[at - 1][1] + 1 >= first:
                continue
            limit = kept[at][0] - 1 if at < len(kept) else len(grams)  # a bigram reaches one word further
            if last < limit:
                kept.insert(at, (first, last, k))
            elif limit - first >= self.needed[k]:
                hits = np.flatnonzero(np.isin(slots[first:limit], self.coded[k])) + first
                matches_here = self.best_end(k, grams[first:limit], {int(x) - first for x in hits})
                if matches_here:
                    heapq.heappush(matches, (-matches_here[0], first, first + matches_here[1], k))
        return kept

    def best_end(self, k: int, grams: list[int], hits: set[int]) -> tuple[int, int] | None:
        """(margin, last) of the best passage that begins at the first of grams."""
        total, best, seen = -self.loss * len(self.templates[k][1]), (-1, 0), set()
        for place, gram in enumerate(grams):
            if gram not in seen:
                seen.add(gram)
                total += self.gain if place in hits else -self.loss
                if total > best[0]:
                    best = total, place
        return best if best[0] >= 0 else None


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """doc_id and the licence notices of every document; none for null and empty texts. Each row comes back once.

    templates: (licence, text); by default all of license_templates().
    """
    scanner = Scanner(license_templates() if templates is None else templates, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[vars(notice) for notice in scanner.scan(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, FOUND_TYPE)], ["doc_id", "notices"])

    return documents_of(docs).mapInArrow(scan, FOUND_SCHEMA)
