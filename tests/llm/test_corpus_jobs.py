"""Corpus jobs on small tables, against plain versions. All texts, ids and vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest

from larder.llm import centroids, infilling, jobs, toxicity
from larder.session import new_run_folder

DRAW = random.Random(3)
INSULTS = ["dumbo", "rotter", "nitwit"]
DISGUISED = ["n1tw1t", "d u m b o", "r.o.t.t.e.r", "nitwiiiit", "DUMB0"]


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark):
    return new_run_folder(spark, "corpus-jobs")


def _prose(n: int) -> str:
    return " ".join("".join(DRAW.choice(["ta", "re", "on", "mi", "sel", "ka"]) for _ in range(DRAW.randint(1, 4))) for _ in range(n))


def test_toxic_documents_are_found_in_disguise(spark, folder):
    texts, toxic = {}, {}
    for key in range(600):
        words = _prose(40).split(" ")
        toxic[key] = int(key % 4 == 0)
        if toxic[key]:
            held_out = zlib.crc32(str(key).encode()) % 5 == 0
            words[DRAW.randrange(40)] = DRAW.choice(DISGUISED if held_out else INSULTS)
        texts[key] = " ".join(words)
    texts |= {600: None, 601: "", 602: "4 4 4 $$$ !!!", 603: "a b c " * 3000}
    source = f"{folder}/toxicity"
    _write(spark, source, "documents", [(k, t, "en") for k, t in texts.items()], "doc_id long, text string, lang string")
    _write(spark, source, "labels", [(k, 1, v) for k, v in toxic.items()] + [(600, 0, None)], "doc_id long, quality int, toxic int")
    result = jobs.toxic_documents(spark, source)
    assert result.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    found = {r.doc_id: r for r in result.collect()}
    assert found.keys() == texts.keys() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items())
    assert {k: r.predicted for k, r in found.items()} == {k: toxic.get(k, 0) for k in texts}


def test_toxicity_without_labels_or_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit(nothing, nothing)
    assert toxicity.score(nothing, model).count() == 0
    assert [r.score for r in toxicity.score(spark.createDataFrame([(1, "dumbo")], "score int, text string"), model).collect()] == [0.0]


def test_infilling_examples_match_plain_strings(spark, folder):
    parts = ["a", "é", "漢", "😀", "\n", "<", "<P", "P>", "S>", " x"]
    texts = {key: "".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 60))) for key in range(300)}
    texts |= {300: None, 301: "", 302: "with <M> inside", 303: "plain text " * 20_000, 304: "aé" * 90_000, 305: "漢" * 50_000, 306: "b" * 70_000 + "é漢" * 3}
    source = f"{folder}/infilling"
    _write(spark, source, "documents", [(k, t, k) for k, t in texts.items()], "doc_id long, text string, n long")
    expected, sha = {}, lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, text in texts.items():
        text, digest = text or "", sha(f"1:{key}")
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        one, two = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:one], text[one:two], text[two:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected[key] = (len(text), "plain", None, None, sha(text), sha(text))
        elif h[3] % 100 < 20:
            expected[key] = (len(text), "spm", one, two - one, sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text))
        else:
            expected[key] = (len(text), "psm", one, two - one, sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text))
    result = jobs.infilling_examples(spark, source)
    assert result.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.01, 0.3, 0.97, 1.0])
def test_character_starts_rank_and_select(share):
    data = np.where(np.random.default_rng(1).random(200_000) < share, 0x61, 0x80).astype(np.uint8)
    starts, places = infilling.CharacterStarts(data), np.flatnonzero(data == 0x61)
    assert (starts.select(np.arange(len(places) + 1)) == np.append(places, len(data))).all()
    at = np.arange(0, len(data) + 1, 7)
    assert (starts.rank(at) == np.searchsorted(places, at)).all()


def _lloyd(vectors: dict[int, list[int]], clusters: int = 8, rounds: int = 10):
    order = sorted(vectors, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())
    means = [list(vectors[key]) for key in order[:clusters]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min(range(len(means)), key=lambda c: (gap(v, means[c]), c))
    for _ in range(rounds):
        members = {c: [v for v in vectors.values() if nearest(v) == c] for c in range(len(means))}
        means = [[sum(x) // len(x) for x in zip(*members[c], strict=True)] if members[c] else means[c] for c in range(len(means))]
    return {key: (nearest(v), gap(v, means[nearest(v)])) for key, v in vectors.items()}, means


def test_embedding_clusters_match_plain_lloyd(spark, folder):
    rows = [(key, [DRAW.gauss(key % 5, 0.7) for _ in range(64)], 1) for key in range(120)]
    rows += [(key, rows[key % 7][1], None) for key in range(120, 140)]  # copies
    odd = [None, [], [0.5] * 63, [0.5] * 65, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63, [None] + [0.0] * 63]
    source = f"{folder}/clusters"
    _write(spark, source, "embeddings", rows + [(500 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, label int")
    expected, means = _lloyd({key: [math.floor(1024 * x) for x in v] for key, v, _ in rows})
    inertia = {c: sum(d for k, d in expected.values() if k == c) for c in range(8)}
    sha = [hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest() for mean in means]
    result = jobs.embedding_clusters(spark, source)
    assert result.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    found = {r.vec_id: tuple(r)[1:] for r in result.collect()}
    assert found == {key: (c, d, inertia[c], sum(inertia.values()), sha[c]) for key, (c, d) in expected.items()}


def test_clustering_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, row_ int"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, [0.5] * 64, 0), (1, [0.5] * 64, 0), (2, [-0.5] * 64, 0)], schema)
    assert sorted(r.distance for r in centroids.cluster_vectors(twice).collect()) == [0, 0, 0]
