"""Corpus operators on small made-up rows, against brute-force versions, exact round trips and held-out texts."""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import pytest
import tiktoken

from aerolake.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    line_dedup,
    near_dedup,
    quality,
    token_files,
    toxicity,
)
from aerolake.llm.components import components
from aerolake.llm.text import without_documents

# Every byte, and a few merges: enough to encode any text.
RANKS = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate([b"th", b"the", b" a", b"in", b"  ", b"\n\n"])}
SCHEMA = "doc_id long, text string, lang string, touched boolean, score string"
LINE = "This made-up line is long enough to count as boilerplate text."
ODD = [
    (1, None, "en", True, "x"),
    (2, "", None, None, None),
    (3, " \n\t\n ", "en", True, "x"),
    (4, "One more text, with a few words in it.", "en", False, None),
    (4, "One more text, with a few words in it.", "en", False, None),
    (5, "ONE MORE text, with a few words in it.", "de", None, "y"),
    (6, "é ß 漢字 \U0001f600 'll it's   \n\n", "fr", None, "y"),
    (7, "long words and lines " * 9000, "en", None, "y"),
    (None, "A text without an id.", "en", None, None),
]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def vocabulary() -> str:
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz#")}
    tokenizer = Tokenizer(models.BPE(letters | {"th": 27}, [("t", "h")], unk_token="#"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer.to_str()


def test_each_row_comes_back_from_every_operator(spark, docs, tmp_path):
    benchmark = spark.createDataFrame([(1, "with a few words"), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1, 0), (7, None, 1)], "doc_id long, quality int, toxic int")
    results = [
        quality.score_quality(docs, quality.train_quality(docs, labels), "lang"),
        toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)),
        language.detect_language(docs, language.learn_dictionaries(docs)),
        licenses.find_licenses(docs),
        decontaminate.benchmark_matches(docs, benchmark),
        byte_bpe.encode_documents(docs, RANKS),
        token_files.read_tokens(token_files.write_tokens(docs, vocabulary(), 27, str(tmp_path / "tokens"))),
        line_dedup.drop_repeated_lines(docs, "touched"),
        near_dedup.near_duplicates(docs),
    ]
    expected = sorted((r.doc_id for r in docs.collect()), key=str)
    for found in results:
        assert sorted((r.doc_id for r in found.collect()), key=str) == expected, found.columns


def test_exact_copies_and_colliding_digests(spark, tmp_path):
    docs = spark.createDataFrame(ODD, SCHEMA)
    docs.write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.deduplicate_files(spark, str(tmp_path / "docs")).collect()}
    assert found[1] == found[2] == (2, 2)
    assert found[4] == found[5] == (5, 3)
    assert found[3] == (3, 1)
    documents = spark.createDataFrame([(1, "a", "same"), (2, "b", "same"), (3, "a", "same")], "doc_id long, text string, digest string")
    retained = spark.createDataFrame([("same", 3, "", 3)], "digest string, keep_id long, locator string, group_size long")
    rows = exact_dedup.assign_copies(documents, retained).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True)}


def test_repeated_lines_stay_in_the_last_document(spark):
    rows = [(i, f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\n{LINE}" if i else f"{LINE}\nx\n{LINE}") for i in range(6)]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (0, 1, 4)] == ["x", "own 1", "own 4"]
    assert found[5].text == rows[5][1]
    assert [found[i].n_dropped for i in range(6)] == [2] * 5 + [0]
    few = spark.createDataFrame(rows[:4], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in line_dedup.drop_repeated_lines(few).collect())


def test_run_levels_are_compacted(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for batch in range(4):
        runs.add(spark.createDataFrame([(batch, 0, 1, 1), (batch, 1, batch, 2)], "doc_id long, position int, key_a long, key_b long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [tuple(r) for r in runs.repeated(4).collect()] == [(1, 1, 3)]


def exact_components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = {}
    for _ in range(12):
        text = [word() for _ in range(draw.choice([3, 40, 90]))]
        for _ in range(draw.choice([1, 6, 12])):
            texts[len(texts)] = " ".join(text)
            text = list(text)
            for _ in range(draw.choice([0, 1, 3])):
                text[draw.randrange(len(text))] = word()
    found = near_dedup.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == exact_components(texts, 2, 80)


def test_components_of_a_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30)], "a long, b long")
    found = dict(map(tuple, components(links, str(tmp_path)).collect()))
    assert found == {i: 1 for i in range(1, 21)} | {30: 30, 40: 30}


def test_benchmark_hits_equal_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(["the", "of", "Cat", "dog", "é1"], k=n))
    items = [(str(i), text(draw.choice([2, 6, 15]))) for i in range(6)]
    docs = [(i, text(draw.choice([0, 5, 60])) + "! " + draw.choice(items)[1].upper().replace("É", "é")) for i in range(30)]
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    expected = {}
    for doc_id, content in docs:
        own, hit, names = words(content), set(), set()
        for name, item in items:
            item = words(item)
            for start in range(max(len(item) - 13, 0) + 1):
                window = item[start : start + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        expected[doc_id] = (len(own), len(hit), sorted(names))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_chunks_are_stitched_like_whole_texts(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["the", " ", "  ", "\n", "'ll", "'", "12", "!?", "in", "é"], k=400)) for _ in range(20)] + ["a" * 500, " " * 500]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    whole = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, RANKS, chunk_chars=64, overlap_chars=16)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: whole.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.bytes).decode() for r in byte_bpe.decode_documents(encoded, RANKS).collect()} == dict(enumerate(texts))


def test_every_character_splits_like_the_library():
    ranks = {bytes([b]): b for b in range(256)} | {b"'t": 256, b" '": 257}
    library, encode = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), byte_bpe.piece_encoder(ranks)
    every = [chr(code) for code in [*range(0xD800), *range(0xE000, 0x110000)]]
    for form in ("{0}'t", " {0}{0} {0}\n", "a{0}1"):
        for start in range(0, len(every), 1 << 14):
            text = "|".join(map(form.format, every[start : start + (1 << 14)]))
            assert encode(byte_bpe.split_text(text)).tolist() == library.encode_ordinary(text)


def test_rank_files(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in RANKS.items()))
    assert byte_bpe.read_ranks(str(path)) == RANKS


def test_token_file_reads_single_documents_and_finds_damage(tmp_path):
    path = str(tmp_path / "tokens.zst")
    rows = [(i * 3, np.arange(i, dtype="<u2").tobytes()) for i in range(50)]
    assert token_files.write_file(path, iter(rows), 2) == (50, sum(range(50)))
    file = token_files.TokenFile(path)
    assert file.find(90).tolist() == list(range(30))
    assert file.find(91) is None
    content = bytearray((tmp_path / "tokens.zst").read_bytes())
    content[-22] ^= 1  # the stored checksum of the last document
    (tmp_path / "tokens.zst").write_bytes(content)
    with pytest.raises(ValueError):
        [token_files.TokenFile(path)[i] for i in range(50)]


def test_classifiers_learn_made_up_labels():
    # Invented words; the marks and the word "zork" stand for what a label describes.
    draw = random.Random(2)
    text = lambda: " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(60))
    good, bad = [text() for _ in range(150)], [text().replace(" ", "*** ") for _ in range(150)]
    net = quality.train([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]], steps=150)
    assert (net.score(good[100:]) >= 0.5).mean() > 0.95
    assert (net.score(bad[100:]) < 0.5).mean() > 0.95
    marked = [t[:90] + " zork zorkly " + t[90:] for t in (text() for _ in range(150))]
    classifier = toxicity.train([(t, 0) for t in good[:100]] + [(t, 1) for t in marked[:100]])
    assert (classifier.score(marked[100:]) >= 0.5).mean() > 0.95
    assert (classifier.score(good[100:]) < 0.5).mean() > 0.95


def test_languages_and_texts_without_letters():
    english, german = "the cat and the dog went over the hill with this and that " * 20, "der hund und die katze gingen über den berg mit diesem und jenem " * 20
    detector = language.Detector({"en": english.encode(), "de": german.encode()})
    assert detector.detect("The dog and the cat went with that")[0] == "en"
    assert detector.detect("Die Katze und der Hund gingen über den Berg")[0] == "de"
    assert detector.detect("12 !? \n")[0] == detector.detect("")[0] == "und"


def test_without_documents_keeps_rows_without_id(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    left = without_documents(docs, spark.createDataFrame([(4,), (99,)], "doc_id long"))
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 2, 3, 5, 6, 7, None]
