"""Groups the words of a corpus that differ by one letter with their commonest spelling.

Words are arranged in a trie by how often they hold each group of letters. Two
words one letter apart differ by at most one letter too many and one too few, so a
depth-first search that may spend one of each meets all near words; those at the
leaves are compared letter by letter. The top of the trie counts four large groups;
Spark deals its nodes to tasks, and each task holds the rest of the trie below one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import documents_of

#: Runs of Latin letters. All of them fit one byte in Latin-1, whose order is that of code points.
WORDS = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters counted together at the top of the trie and below; all others form one more group.
TOP_GROUPS = ["en", "tai", "orhs"]
LOWER_GROUPS = ["e", "n", "t", "a", "i", "o", "r", "h", "s", "u", "c", "l", "d", "g"]
#: By how much a near word's counts at the top may differ: one letter more, one less, or both.
STEPS = np.array([d for d in product((-1, 0, 1), repeat=len(TOP_GROUPS) + 1) if d.count(1) <= 1 and d.count(-1) <= 1])

#: Characters of a long text whose words are listed at once.
SLICE_CHARS = 1 << 20
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Words of one node that one task holds; a larger node is split.
NODE_WORDS = 50_000
#: Nodes with so few words are not split further.
LEAF_WORDS = 8
#: Pairs that are compared at once, and letters of each end that are compared at first.
PAIRS = 1 << 18
END_LETTERS = 24

NEAR_SCHEMA = "word string, n_near long, form_n long, form string"


def word_lists(text: str) -> Iterator[list[str]]:
    """The words of a text in lists of bounded size; no word is cut."""
    at = 0
    while at < len(text):
        last = WORDS.match(text, at + SLICE_CHARS)
        end = last.end() if last else at + SLICE_CHARS
        yield WORDS.findall(text, at, end)
        at = end


def count_words(docs: DataFrame) -> DataFrame:
    """word and n of every run of Latin letters in the texts, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([word.encode("latin-1").lower().decode("latin-1") for word in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for words in word_lists(text.as_py()):
                    found.update(words)
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return documents_of(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray, groups: list[str]) -> np.ndarray:
    """How often each word holds letters of each group, and of none."""
    sizes = np.char.str_len(words)
    group = np.full(256, len(groups))
    for number, letters in enumerate(groups):
        group[list(letters.encode("latin-1"))] = number
    letters = group[np.frombuffer(b"".join(words.tolist()), np.uint8)]
    place = np.repeat(np.arange(len(words)), sizes) * (len(groups) + 1) + letters
    return np.bincount(place, minlength=len(words) * (len(groups) + 1)).reshape(len(words), -1)


def as_bytes(words: pa.Array) -> np.ndarray:
    return np.array([word.encode("latin-1") for word in words.to_pylist()], object)


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once as a member of its node, and as a visitor of it and of the near nodes that come later."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 13):
            rows = batch.slice(start, 1 << 13)
            words = as_bytes(rows["word"])
            counts = letter_counts(np.array(words, bytes) if len(words) else np.empty(0, "S1"), TOP_GROUPS)
            for role, step in enumerate([STEPS[len(STEPS) // 2]] * 2 + [*STEPS[len(STEPS) // 2 + 1 :]]):
                at = counts + step
                real = (at >= 0).all(axis=1)
                node = (at[real] & 0xFFFF) @ (1 << np.arange(0, 16 * at.shape[1], 16))
                chosen = rows.filter(pa.array(real))
                roles = pa.array(np.full(chosen.num_rows, min(role, 2)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), roles, chosen["word"], chosen["n"]], ["node", "role", "word", "n"])


class Trie:
    """The words of one node, arranged by the counts of single letters."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        counts = letter_counts(np.array(words, bytes), LOWER_GROUPS)
        order = np.lexsort(counts.T[::-1])
        self.words, self.n, self.counts = words[order], n[order], counts[order]
        self.ends = letters_of_ends(self.words)

    def visit(self, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (visitor, member) of words whose counts allow them to be near, by depth-first search."""
        counts = letter_counts(np.array(visitors, bytes), LOWER_GROUPS)
        everyone = np.arange(len(visitors))
        # Range of members, level, visitors that got here, and what they may still spend.
        stack = [(0, len(self.words), 0, everyone, np.ones(len(visitors), bool), np.ones(len(visitors), bool))]
        while stack:
            low, high, level, who, more, less = stack.pop()
            if not who.size:
                continue
            if level == counts.shape[1] or high - low <= LEAF_WORDS:
                for part in np.array_split(who, 1 + who.size * (high - low) // PAIRS):
                    yield np.repeat(part, high - low), np.tile(np.arange(low, high), part.size)
                continue
            column = self.counts[low:high, level]
            cuts = [0, *np.flatnonzero(np.diff(column)) + 1, high - low]
            own = counts[who, level]
            for a, b in zip(cuts, cuts[1:], strict=False):
                surplus = column[a] - own
                fits = (surplus == 0) | ((surplus == 1) & more) | ((surplus == -1) & less)
                spent = surplus[fits]
                stack.append((low + a, low + b, level + 1, who[fits], more[fits] & (spent != 1), less[fits] & (spent != -1)))


def letters_of_ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first letters of each word, the last ones backwards, and its length."""
    grid = lambda parts: np.array(parts, f"S{END_LETTERS}").view(np.uint8).reshape(len(words), END_LETTERS)
    return grid([w[:END_LETTERS] for w in words]), grid([w[: -END_LETTERS - 1 : -1] for w in words]), np.array([*map(len, words)])


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def are_near(own: tuple, other: tuple, pairs: tuple[np.ndarray, np.ndarray], words: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which pairs are one letter apart: all letters but one lie in what both words begin or end with."""
    u, v = pairs
    shared = np.zeros(len(u), np.int64)
    for side in (0, 1):
        same = own[side][u] == other[side][v]
        shared += np.where(same.all(axis=1), END_LETTERS, same.argmin(axis=1))
    longer = np.maximum(own[2][u], other[2][v])
    near = (np.abs(own[2][u] - other[2][v]) <= 1) & (shared >= np.minimum(longer - 1, END_LETTERS))
    for i in np.flatnonzero(near & (longer > END_LETTERS)):
        near[i] = one_letter_apart(words[u[i]], members[v[i]])
    return near


def search_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many near words each word of a node and each visitor has there, and the commonest of them."""
    words, n, trie = [], [], None
    for batch in batches:
        role, of_batch, n_batch = batch["role"].to_numpy(), as_bytes(batch["word"]), batch["n"].to_numpy()
        words.append(of_batch[role == 0])
        n.append(n_batch[role == 0])
        if (role == 0).all():
            continue
        if trie is None:  # members come first
            if not sum(map(len, words)):
                return
            trie = Trie(np.concatenate(words), np.concatenate(n))
        visitors, n_visitors, at_home = of_batch[role > 0], n_batch[role > 0], role[role > 0] == 1
        ends, found = letters_of_ends(visitors), []
        for u, v in trie.visit(visitors):
            near = are_near(ends, trie.ends, (u, v), visitors, trie.words)
            u, v = u[near], v[near]
            once = ~at_home[u] | (visitors[u] < trie.words[v]).astype(bool)
            found.append((u[once], v[once] + len(visitors)))
        if found:
            u, v = map(np.concatenate, zip(*found, strict=True))
            yield commonest(np.concatenate([visitors, trie.words]), np.concatenate([n_visitors, trie.n]), np.r_[u, v], np.r_[v, u])


def commonest(words: np.ndarray, n: np.ndarray, own: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """For every word with near words: their number, and the commonest, the smallest of equally common ones."""
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort([rank[near], -n[near], own])
    own, near = own[order], near[order]
    first = np.flatnonzero(np.diff(own, prepend=-1))
    text = lambda chosen: pa.array([word.decode("latin-1") for word in words[chosen]], pa.string())
    counts = np.diff(np.r_[first, len(own)])
    columns = [text(own[first]), pa.array(counts, pa.int64()), pa.array(n[near[first]], pa.int64()), text(near[first])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, node_words: int = NODE_WORDS) -> DataFrame:
    """n_near, and form with its count form_n, of all words (word, n) that have a word one letter apart.

    A node with more than node_words words is split, and its visitors go to every part.
    """
    dealt = words.select("word", "n").mapInArrow(deal, "node long, role int, word string, n long")
    members, visitors = dealt.filter("role = 0"), dealt.filter("role > 0")
    sizes = members.groupBy("node").agg(F.ceil(F.count("*") / node_words).alias("parts"))
    parts = sizes.filter("parts > 1")
    count = F.coalesce("parts", F.lit(1))
    members = members.join(parts, "node", "left").withColumn("part", F.pmod(F.xxhash64("word"), count))
    visitors = visitors.join(parts, "node", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    rows = members.unionByName(visitors).select("node", "part", "role", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search_node(batches)

    found = rows.repartition("node", "part").sortWithinPartitions("node", "part", "role").groupBy("node", "part").applyInArrow(search, NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def roots(forms: DataFrame, folder: str) -> DataFrame:
    """word and root: the last word reached by going from word to form again and again.

    Each round, written under folder, doubles the steps taken. A form must be
    commoner than its word, so there are no circles.
    """
    spark, step, number = forms.sparkSession, forms.select("word", F.col("form").alias("root")), 0
    while True:
        path = f"{folder}/round-{number}"
        step.write.parquet(path)
        step = spark.read.schema("word string, root string").parquet(path)
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = step.join(further, "root", "left")
        if joined.filter("next IS NOT NULL").isEmpty():
            return step
        step, number = joined.select("word", F.coalesce("next", "root").alias("root")), number + 1


def spelling_variants(docs: DataFrame, folder: str, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts with the spelling that each is a variant of.

    Words have least_letters letters and stand least_count times in the texts (n). form is
    the commonest word one letter apart, if it is at least `times` as common, which must be
    2 or more; form_n is its count, n_near the number of words one letter apart, and root
    the word that the forms lead to. Null and empty texts have no words; rows that repeat
    count again. Intermediate tables are written under folder.
    """
    spark, path = docs.sparkSession, f"{folder}/words"
    count_words(docs).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)).write.parquet(path)
    words = spark.read.schema("word string, n long").parquet(path)
    common = F.col("form_n") >= times * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")
    )
    joined.write.parquet(f"{folder}/forms")
    forms = spark.read.schema(joined.schema).parquet(f"{folder}/forms")
    last = roots(forms.filter("form IS NOT NULL"), f"{folder}/roots")
    return forms.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
