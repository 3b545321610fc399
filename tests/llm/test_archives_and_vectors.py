"""Archives and embedding links. All pages and vectors are made up for the test."""

from __future__ import annotations

import gzip
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import archives, embedding_links
from larder.session import new_run_folder


def test_archives_return_what_was_written(spark):
    long_page = ("é<p>0\r\n\r\nWARC/1.1\r\n</p>" * 3000).encode()
    pages = [(1, "http://a.example/ x", b"same"), (2, None, b"same"), (3, "u", None), (4, "u", b""), (5, "u", long_page)]
    table = spark.createDataFrame(pages, "id long, uri string, payload binary").withColumn("payload", F.coalesce("payload", F.lit(b"")))
    name = lambda c: F.concat(F.lit("urn:page:"), c)
    folder = new_run_folder(spark, "test-warc")
    archives.write_archives(archives.first_copies(table).select(name("id").alias("record_id"), "uri", "payload", name("refers_to").alias("refers_to")), folder)
    found = {r.record_id[-1]: r for r in archives.read_archives(spark, folder).collect()}
    assert {k: r.record_type for k, r in found.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "revisit", "5": "response"}
    assert found["2"].refers_to == "urn:page:1" and found["2"].payload_length == 4 and found["2"].payload is None
    assert found["5"].payload == long_page and found["3"].payload == b""


def test_archives_with_one_gzip_member_per_record_are_read_whole(spark):
    pages = {f"urn:page:{n}": f"page {n}".encode() * 4000 * n for n in range(4)}
    members = [gzip.compress(record + b"\r\n") for name, payload in pages.items() for record in archives._records(name, "u", payload, None)]
    assert len(members) > len(pages)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "pages.warc.gz"), "wb") as out:
        out.write(b"".join(members))
    assert {r.record_id: bytes(r.payload) for r in archives.read_archives(spark, folder).collect()} == pages
    cut = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(cut, "pages.warc.gz"), "wb") as out:
        out.write(b"".join(members)[:-12])
    with pytest.raises(Exception, match="end-of-stream"):
        archives.read_archives(spark, cut).collect()


def test_broken_chunks_are_refused():
    framed = archives.to_chunks(b"x" * 20_000)
    assert archives.from_chunks(framed) == b"x" * 20_000
    with pytest.raises(ValueError):
        archives.from_chunks(framed.replace(b"2000\r\n", b"1fff\r\n"))


def test_linked_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    near = base[random.integers(0, 12, 120)] + random.normal(size=(120, 16)) * 0.1
    vectors = [list(map(float, v)) for v in np.concatenate([base, near, near[:9], near[:5] * 2])]
    rows = [(n, v, n % 2) for n, v in enumerate(vectors)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [None] * 16, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    points = np.array(vectors, np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    close = (points @ points.T >= 0.98) & (np.arange(len(points)) % 2 == (np.arange(len(points)) % 2)[:, None])
    np.fill_diagonal(close, False)
    group = np.arange(len(points))
    for _ in group:
        group = np.minimum(group, np.where(close, group, len(points)).min(1))
    assert found == {n: (int(close[n].sum()), int(group[n])) for n in range(len(points))} | {n: (0, n) for n in range(900, 905)}
