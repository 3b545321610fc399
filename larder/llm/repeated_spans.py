"""Remove word sequences that already occurred earlier in the corpus.

Every document is cut into fixed, non-overlapping reference blocks of half a window, so any
window of repeated words holds a whole block of its other occurrence. The blocks are the
index, and the rolling words of all documents probe it. Around the hits, whole windows are
compared, which extends them to the maximal repeats. Only the first occurrence stays.

Hashes travel in packed arrays, one row per block of documents and hash range, and the
answers return to the documents they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import SPACED, Words, cut_words, ngrams, slices, text_buffer

BLOCK_BYTES = 24 << 20

#: What a batch asks about: how many keys each row has, and the keys.
Questions = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def ask(rows: DataFrame, questions: Questions, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type, ranges: int) -> DataFrame:
    """Bring equal keys of all documents together and return those that ``judge`` picks.

    ``rows`` has doc_id, text and what else ``questions`` needs. A key's last bit is a mark, the
    rest is dealt out by its remainder, and the quotient travels with the mark as ``kind``.
    ``judge`` sees these for one remainder with their doc_ids, a document's keys in order.
    Returns (doc_id, keys) for documents with an answer, keys without marks.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, keys, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            owners = np.repeat(np.concatenate(ids), np.concatenate(sizes))
            asked = np.concatenate(keys)
            plain, mark = asked >> np.uint64(1), asked & np.uint64(1)
            to = (plain % np.uint64(ranges)).astype(np.uint16 if ranges < 1 << 16 else np.uint32)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(ranges + 1))
            asked, owners = (plain // np.uint64(ranges) * np.uint64(2) + mark)[order].astype(kind), owners[order]
            some = np.flatnonzero(np.diff(cuts))
            for few in np.array_split(some, max(1, len(some) // 256)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(few, pa.int32()), pa.array([asked[cuts[r] : cuts[r + 1]].tobytes() for r in few], pa.binary()),
                     pa.array([owners[cuts[r] : cuts[r + 1]].tobytes() for r in few], pa.binary())],
                    names=["range", "keys", "owners"],
                )

        for batch in slices(batches):
            size, found = questions(batch)
            ids.append(batch["doc_id"].to_numpy())
            sizes.append(size)
            keys.append(found)
            held += batch["text"].nbytes
            if held >= BLOCK_BYTES:
                yield from packed()
                ids, sizes, keys, held = [], [], [], 0
        if ids:
            yield from packed()

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), kind)
        owners = np.frombuffer(b"".join(group["owners"]), np.int64)
        picked = judge(keys, owners)
        keys = (keys[picked] >> 1).astype(np.uint64) * np.uint64(ranges) + np.uint64(group["range"].iloc[0])
        owners = owners[picked]
        order = np.argsort(owners, kind="stable")
        keys, owners = keys[order], owners[order]
        heads = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, np.int64)
        cuts = np.append(heads, len(owners))
        return pd.DataFrame({"doc_id": owners[heads], "keys": [keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})

    found = rows.mapInArrow(deal, "range int, keys binary, owners binary").groupBy("range").applyInPandas(answer, "doc_id long, keys binary")
    return found.groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))


def anchor_keys(words: Words, half: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and short hash of every ``half``-word sequence, and whether it is a reference block of its document."""
    at, hashes = ngrams(words, half)
    first = np.repeat(words.bounds[:-1], words.counts())[at]
    return at, hashes >> np.uint64(64 - bits), (at - first) % half == 0


def hits(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Probes that equal a reference block other than themselves; a key's last bit marks reference blocks."""
    _, inverse = np.unique(keys >> 1, return_inverse=True)
    return np.bincount(inverse, keys & 1)[inverse] > (keys & 1)


def later(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """All occurrences of a key but that in the smallest doc_id, there the first."""
    order = np.lexsort((owners, keys))
    picked = np.ones(len(keys), bool)
    picked[order[np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))]] = False
    return picked if len(keys) else np.zeros(0, bool)


def mark_removed(words: Words, hashes: np.ndarray, at: np.ndarray, document: int, repeated: np.ndarray, n: int) -> np.ndarray:
    """Which words of a document lie in windows that occurred before.

    ``repeated`` holds a window once for each of its later occurrences here. One less than the
    document has means that the first occurrence of all is here and stays.
    """
    first, last = words.bounds[document], words.bounds[document + 1]
    low, high = np.searchsorted(at, [first, last])
    mine = hashes[low:high] >> np.uint64(1)
    order = np.argsort(mine, kind="stable")
    known, times = np.unique(repeated, return_counts=True)
    start, stop = np.searchsorted(mine[order], known), np.searchsorted(mine[order], known, "right")
    edge = np.zeros(last - first + 1, np.int64)
    later_ones = np.zeros(len(mine) + 1, np.int64)
    np.add.at(later_ones, stop - times, 1)
    np.add.at(later_ones, stop, -1)
    places = at[low:high][order[np.flatnonzero(np.cumsum(later_ones[:-1]) > 0)]] - first
    np.add.at(edge, places, 1)
    np.add.at(edge, places + n, -1)
    return np.cumsum(edge[:-1]) > 0


def drop_repeated_spans(documents: DataFrame, n: int = 20) -> DataFrame:
    """Remove every word in a window of ``n`` words that starts earlier in the corpus as well.

    Earlier means in a smaller doc_id, or before in the same document; windows are judged on the
    input. Takes (doc_id, text), doc_ids distinct, and returns doc_id, n_words, n_removed and
    kept, the remaining words joined by blanks. Words are cut at white space. Null texts have
    none.
    """
    half = n // 2
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = 29 + ranges.bit_length()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def probe(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = cut_words(*text_buffer(batch["text"]), SPACED)
        at, hashes, reference = anchor_keys(words, half, bits)
        return np.diff(np.searchsorted(at, words.bounds)), hashes * np.uint64(2) + reference

    def extend(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The whole windows around the hits; documents without hits have none."""
        if not batch["keys"].null_count < batch.num_rows:
            return np.zeros(batch.num_rows, np.int64), np.zeros(0, np.uint64)
        words = cut_words(*text_buffer(batch["text"]), SPACED)
        found = np.unique(np.frombuffer(b"".join(x for keys in batch["keys"].to_pylist() for x in keys or ()), np.uint64))
        starts, hashes, _ = anchor_keys(words, half, bits)
        hit = np.zeros(len(words.hashes) + n + 1, np.int64)
        hit[starts[np.isin(hashes, found)] + 1] = 1
        hit = np.cumsum(hit)
        at, windows = ngrams(words, n)
        near = hit[at + n - half + 1] > hit[at]
        return np.diff(np.searchsorted(at[near], words.bounds)), windows[near] >> np.uint64(1) << np.uint64(1)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch["text"])
            words = cut_words(data, offsets, SPACED)
            at, hashes = ngrams(words, n)
            removed, kept = [], []
            for document, keys in enumerate(batch["keys"].to_pylist()):
                parts = data[offsets[document] : offsets[document + 1]].tobytes().split()
                gone = np.zeros(len(parts), bool)
                if keys:
                    gone = mark_removed(words, hashes, at, document, np.frombuffer(b"".join(keys), np.uint64), n)
                    parts = compress(parts, ~gone)
                removed.append(int(gone.sum()))
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"]
            )

    # Both joins keep all texts, so Spark places the texts by doc_id once and reads them twice.
    anchored = texts.join(ask(texts, probe, hits, np.uint32, ranges), "doc_id", "left")
    repeated = ask(anchored, extend, later, np.uint64, ranges)
    return texts.join(repeated, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
