"""Find benchmark passages in training documents by winnowed fingerprints.

A passage is ``n`` consecutive words of a benchmark item. Winnowing keeps the smallest k-gram
hash of every such window, so a document that holds a passage holds its fingerprint too.
Documents are joined with the fingerprints first; windows around a hit are then compared in
full. Benchmarks go to the tasks in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import ALPHANUMERIC_FOLDED, Words, cut_words, ngram_hashes, ngrams, slices, text_buffer

#: Benchmark text that one pass over the documents searches for, in bytes.
BLOCK_BYTES = 16 << 20
GRAM = 5
FOUND = "doc_id long, text string, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


@dataclass
class Passages:
    """Windows of one length: sorted hashes, and the items ``items[bounds[i]:bounds[i + 1]]`` that hold each."""

    length: int
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    fingerprints: np.ndarray | None


def winnow(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``length`` words in one document, and the smallest k-gram hash in it."""
    grams = ngram_hashes(words.hashes, GRAM)
    smallest = grams
    for _ in range(length - GRAM):
        smallest = np.minimum(smallest[:-1], grams[len(grams) - len(smallest) + 1 :])
    room = np.repeat(words.bounds[1:], words.counts())[: len(smallest)]
    at = np.flatnonzero(np.arange(len(smallest)) + length <= room)
    return at, smallest[at]


def index_items(texts: pa.Array, n: int) -> list[Passages]:
    """Index the passages of benchmark items by length; an item of fewer than n words is one passage."""
    words = cut_words(*text_buffer(texts), ALPHANUMERIC_FOLDED)
    counts, found = words.counts(), []
    for length in sorted({min(n, int(c)) for c in counts if c}):
        at, hashes = ngrams(words, length)
        owner = words.document_of_word()[at]
        fits = np.minimum(counts, n)[owner] == length
        pairs = np.unique(np.stack([hashes[fits], owner[fits].astype(np.uint64)]), axis=1)
        unique, first = np.unique(pairs[0], return_index=True)
        fingerprints = None
        if length == n >= GRAM:
            _, smallest = winnow(words, n)
            fingerprints = np.unique(smallest)
        found.append(Passages(length, unique, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64), fingerprints))
    return found


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def search(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Start words of the windows that equal a passage, and the passages' indexes."""
    at, hashes = ngrams(words, passages.length)
    if passages.fingerprints is not None and len(at):
        _, smallest = winnow(words, passages.length)
        fresh = np.append(True, smallest[1:] != smallest[:-1])  # neighbours often share their smallest k-gram
        near = _among(smallest[fresh], passages.fingerprints)[np.cumsum(fresh) - 1]
        at, hashes = at[near], hashes[near]
    hit = _among(hashes, passages.hashes)
    return at[hit], np.searchsorted(passages.hashes, hashes[hit])


def _find(batch: pa.RecordBatch, index: list[Passages], names: np.ndarray) -> pa.RecordBatch:
    words = cut_words(*text_buffer(batch["text"]), ALPHANUMERIC_FOLDED)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for passages in index:
        at, which = search(words, passages)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + passages.length, -1)
        document = np.searchsorted(words.bounds, at, "right") - 1
        hits = np.unique(np.stack([document, which]), axis=1)
        sizes = passages.bounds[hits[1] + 1] - passages.bounds[hits[1]]
        start = np.repeat(passages.bounds[hits[1]] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        pairs.append(np.stack([np.repeat(hits[0], sizes), passages.items[start + np.arange(sizes.sum())]]))
    inside = np.cumsum(edge[:-1]) > 0
    spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
    for document, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
        if names[item] is not None:
            items[document].append(names[item])
    for document in np.unique(np.searchsorted(words.bounds, np.flatnonzero(inside), "right") - 1):
        first, last = words.bounds[document : document + 2]
        turn = np.flatnonzero(np.diff(np.concatenate([[0], inside[first:last], [0]]).astype(np.int8)))
        spans[document] += [{"start": int(a), "stop": int(b)} for a, b in turn.reshape(-1, 2)]
    columns = [batch["doc_id"], batch["text"], pa.array(words.counts()), pa.array(spans, batch["spans"].type), pa.array(items, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "spans", "items"])


def find_passages(documents: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Find every passage of n benchmark words in (doc_id, text), whatever the case of A-Z.

    ``benchmark`` has (item_id, text). Returns one row per document: doc_id, text, n_words,
    ``spans`` of hit words (start, stop) and the sorted, distinct ``items`` whose passages occur.
    Null texts have no words; items without words match nothing; an item with a null id marks
    words but is not listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:long,stop:long>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            (index_items(table["text"].combine_chunks(), n), np.array(table["item_id"].to_pylist(), object))
        )

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for batch in slices(batches):
                yield _find(batch, index, names)

        found = found.mapInArrow(scan, FOUND)
        if blocks > 1:
            found = found.checkpoint()
    merged = F.expr(
        "aggregate(array_sort(spans), named_struct('n', 0L, 'end', 0L), (s, x) -> named_struct("
        "'n', s.n + greatest(0L, x.stop - greatest(s.end, x.start)), 'end', greatest(s.end, x.stop))).n"
    )
    return found.select("doc_id", "text", "n_words", merged.alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items"))
