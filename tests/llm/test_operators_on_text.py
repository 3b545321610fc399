"""Corpus operators against brute-force versions. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import decontamination, language, line_templates, ngram_join, pieces, repeated_spans, token_counts

RANDOM = random.Random(5)
WORDS = [f"w{n}" for n in range(400)]


def _text(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain texts, copies, near copies, shared passages, and odd rows."""
    found: dict[int, str | None] = {n: _text(RANDOM.randint(30, 90)) for n in range(40)}
    for n in range(40, 60):
        words = found[n % 4].split(" ")
        words[RANDOM.randrange(len(words))] = "changed"
        found[n] = " ".join(words) if n % 3 else found[n % 4]
    passage = _text(25)
    for n in range(60, 66):
        found[n] = f"{_text(12)}\n{passage} {_text(9)} {passage if n == 61 else ''}"
    return found | {66: None, 67: "", 68: " \n\t ", 69: "one two", 70: "ONE two", 71: "é ▁  x", 72: _text(30_000)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).cache()


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicate_groups_match_all_pairs(documents, texts):
    sets = {}
    for key, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _split(text)]
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r.doc_id: (r.n_ngrams, r.component_id) for r in ngram_join.near_duplicate_groups(documents).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}


def test_blocks_hold_no_more_documents_than_their_numbers_tell_apart():
    sizes = [5_000, *[10_000] * 7, 140_000]
    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": ["a"] * n}) for n in sizes]
    blocks = [len(ids) for ids, _, _ in ngram_join._blocks(iter(batches), 5, ngram_join.SPACED_FOLDED)]
    assert sum(blocks) == sum(sizes) and max(blocks) <= 1 << 16


def test_repeated_spans_match_a_scan_in_order(documents, texts):
    seen, expected = set(), {}
    for key in sorted(texts):
        words = _split(texts[key])
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_spans.drop_repeated_spans(documents).collect()}
    assert found == expected


def test_benchmark_passages_match_a_scan(spark, documents, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    items = {"a": " ".join(_split(texts[3])[5:25]).upper(), "b": "one, two", "c": "", "d": None, "e": _text(40), "f": " ".join(_split(texts[3])[:12])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(documents, benchmark).collect()}
    for key, text in texts.items():
        mine, hit, names = words(text), set(), set()
        for name, item in items.items():
            theirs = words(item)
            size = min(10, len(theirs))
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(mine) - size + 1):
                if tuple(mine[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(name)
        assert found[key] == (len(mine), len(hit), sorted(names)), key


def test_languages_are_told_apart_on_texts_not_trained_on(spark):
    kinds = {"aa": "the of and to in that it is was for".split(), "bb": "der die und das ist nicht ein zu von mit".split()}
    rows = [(n, " ".join(RANDOM.choice(kinds[k]) for _ in range(20)), k) for n, k in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame(rows + [(80, None, "aa"), (81, "12 345 --", None), (82, "", "bb")], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(found[n].lang_pred == kind for n, _, kind in rows)
    assert [found[n].lang_pred for n in (80, 81, 82)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(table, language.fit(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_token_counts_match_greedy_splitting():
    for _ in range(150):
        vocabulary = {tuple(RANDOM.choice(b"ab") for _ in range(RANDOM.randint(1, 4))) + ((token_counts.END,) if RANDOM.random() < 0.4 else ()) for _ in range(8)}
        machine = token_counts.Automaton(tuple(vocabulary))
        for _ in range(20):
            word = bytes(RANDOM.choice(b"ab") for _ in range(RANDOM.randint(1, 9)))
            rest, count = (*word, token_counts.END), 0
            while rest and rest != (token_counts.END,):
                size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), 0)
                rest, count = (rest[size:], count + 1) if size else ((), 1)
                if not size:
                    count = 1
            data = __import__("numpy").frombuffer(word, "uint8")
            assert machine.count(data, *(__import__("numpy").array([x]) for x in (0, len(word))))[0] == count


def test_lines_of_one_template_stay_only_in_their_first_document(spark):
    own = [" ".join(f"{RANDOM.choice('bcdfg')}{RANDOM.choice('aeiou')}{n}x".replace(str(n), "") + chr(97 + n % 26) * 3 for _ in range(9)) for n in range(6)]
    rows = [(n, f"{own[n]}\nPage {n} of {n + 9} printed for you\n\nAll rights kept") for n in range(5)] + [(5, None), (6, ""), (7, own[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit(1))
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in line_templates.drop_recurring_lines(table).collect()}
    assert found[0] == (rows[0][1], 0)
    assert all(found[n] == (f"{own[n]}\n", 2) for n in range(1, 5))
    assert found[5] == (None, 0) and found[6] == ("", 0) and found[7] == (own[5], 0)


def test_lines_that_only_look_alike_stay(spark):
    ends = ["early.", "late.", "again."]
    rows = [(n, f"{n} {n + 7} {n * 3}.5\n| {n}1 | {n}2 |\nWe went home {ends[n]}\n1 2 3") for n in range(3)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {n: text if n == 0 else text.removesuffix("\n1 2 3") for n, text in rows}


def _pieces() -> pieces.Pieces:
    names = [" ", "w", "1", "2", "3", " w", "12", " w1", "23", "  "]
    texts = (*(bytes([b]) for b in range(256)), *(n.encode() for n in names))
    return pieces.Pieces({n: (-1.0 - i / 7, 256 + i) for i, n in enumerate(names)}, 0, texts)


def _model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoded_texts_decode_to_themselves(documents, texts):
    decoded = pieces.decode(pieces.encode(documents, _pieces()), _pieces())
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {key: text or "" for key, text in texts.items()}


@pytest.mark.parametrize("known", [_pieces(), pieces.read_pieces(_model())], ids=["unigram", "merges"])
def test_the_lattice_finds_the_same_path_as_the_tasks(spark, known):
    words = ["w123", "", "w", "é1", "a▁w", "123123", "w12w12", "  w", " " * 17, "the\nother", "=" * 50, "thethether"]
    found = pieces.segment_words(spark.createDataFrame([(" " + w,) for w in words], "word string"), known).collect()
    ids = {r.word[1:]: r.ids for r in found}
    alone = (pieces.merged_parts if known.merges else pieces.best_path)(known)
    assert ids == {w: alone(" " + w) for w in words}
    assert ids == {w: np.frombuffer(x, np.int32).tolist() for w, x in pieces.word_encoder(known)(words).items()}


def test_documents_get_the_ids_of_the_models_own_encoder(spark):
    import sentencepiece

    model, known = sentencepiece.SentencePieceProcessor(model_file=_model()), pieces.read_pieces(_model())
    parts = ["the", "ed", "er", "on", "tion", " ", "  ", "\n", "é", "漢", "=", "==", "1", "😀", "'s"]
    texts = {n: "".join(RANDOM.choices(parts, k=RANDOM.randint(1, 60))) for n in range(400)}
    texts |= {400: "a   b", 401: "   a", 402: "a   ", 403: " ", 404: " " * 40, 405: "the" * 5000, 406: "", 407: "=" * 3000}
    encoded = pieces.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4), known)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {n: model.encode(text) for n, text in texts.items()}
    marked = spark.createDataFrame([(0, "a▁the ▁ the▁")], "doc_id long, text string")
    assert pieces.decode(pieces.encode(marked, known), known).first().decoded == "a▁the ▁ the▁"
