"""Remove every byte that lies in a long string found at another place of the corpus as well.

A string of 200 bytes holds at least one anchor, the smallest hash of a short byte sequence in
it, at the same place in all its occurrences. Anchors found once rule out most of the corpus.
The surroundings of the others are dealt out by anchor, so equal strings meet in one task.
There all suffixes are ranked by their first 200 bytes: ranks of 8 bytes are joined to ranks of
16 and so on, each time with one sort. Suffixes of equal rank are repeats, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeated_spans import ask
from larder.llm.words import mix, powers, slices, text_buffer

LENGTH = 200
GRAM = 32
#: An anchor is the smallest of this many neighbouring hashes.
REACH = LENGTH - GRAM + 1


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` neighbours."""
    best, done = values, 1
    while done * 2 <= size:
        best, done = pick(best[:-done], best[done:]), done * 2
    return best if done == size else pick(best[: len(best) - size + done], best[size - done :])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of one text's anchors; every LENGTH bytes hold at least one whole."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(1 << max(18, len(data).bit_length()))
    total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)]))
    hashes = mix(mix((total[GRAM:] - total[:-GRAM]) * down[: len(data) - GRAM + 1]))
    smallest = _slide(hashes, REACH, np.minimum)
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, smallest, edge]), REACH, np.maximum) == hashes)
    return at, hashes[at] >> np.uint64(1) << np.uint64(1)


def repeated(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[inverse] > 1


def prefix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the LENGTH bytes from each position on; equal strings have equal ranks."""
    padded = np.append(data, np.zeros(LENGTH + 8, np.uint8))
    ranks = np.zeros(len(padded) - 8, np.uint64)
    for i in range(8):
        ranks = ranks << np.uint64(8) | padded[i : i + len(ranks)]
    size = 8
    while size < LENGTH:
        step = min(size, LENGTH - size)
        _, ranks = np.unique(ranks, return_inverse=True)
        after = np.append(ranks[step:], np.zeros(step, ranks.dtype))
        ranks, size = ranks.astype(np.uint64) * np.uint64(len(ranks) + 1) + after.astype(np.uint64), size + step
    return ranks[: len(data)]


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else.

    Takes (doc_id, text), doc_ids distinct; strings are judged on the input, in UTF-8, and do not
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans and kept (binary). Null texts
    are empty.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def questions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffer(batch["text"])
        found = [anchors(data[a:b])[1] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return np.array([len(x) for x in found]), np.concatenate(found)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch["text"])
            rows: list[tuple[int, int, int, bytes]] = []
            for n, keys in enumerate(batch["keys"].to_pylist()):
                text = data[offsets[n] : offsets[n + 1]]
                at, hashes = anchors(text)
                shared = np.isin(hashes >> np.uint64(1), np.frombuffer(b"".join(keys), np.uint64))
                at, to = at[shared], (hashes[shared] >> np.uint64(1)) % np.uint64(ranges)
                order = np.lexsort((at, to))
                at, to = at[order], to[order]
                first, last = np.maximum(at - REACH + 1, 0), np.minimum(at + LENGTH, len(text))
                fresh = np.flatnonzero(np.append(True, (to[1:] != to[:-1]) | (first[1:] > last[:-1])))
                ends = np.append(fresh[1:], len(at)) - 1
                key = batch["doc_id"][n].as_py()
                rows += [(int(to[a]), key, int(first[a]), text[first[a] : last[b]].tobytes()) for a, b in zip(fresh, ends, strict=True)]
            columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "doc_id", "start", "part"])

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        """Repeated runs of each part; equal parts are ranked once."""
        codes, parts = pd.factorize(shard["part"])
        copied = np.bincount(codes) > 1
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.array([len(part) for part in parts])
        ends = np.cumsum(sizes)
        whole = np.flatnonzero(np.arange(len(data)) + LENGTH <= np.repeat(ends, sizes))
        owner = np.searchsorted(ends, whole, "right")
        picked = repeated(prefix_ranks(data)[whole], whole) | copied[owner]
        starts, owner = whole[picked], owner[picked]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (np.diff(starts) > 1) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
        begin = (ends - sizes)[owner[heads]]
        runs = pd.DataFrame({"code": owner[heads], "first": starts[heads] - begin, "last": starts[tails] + LENGTH - begin})
        found = shard[["doc_id", "start"]].assign(code=codes).merge(runs, on="code")
        return pd.DataFrame({"doc_id": found["doc_id"], "start": found["start"] + found["first"], "stop": found["start"] + found["last"]})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch["text"])
            removed, runs, kept = [], [], []
            for n, spans in enumerate(batch["spans"].to_pylist()):
                text = data[offsets[n] : offsets[n + 1]]
                gone = np.zeros(len(text), bool)
                for span in spans or ():
                    gone[span["start"] : span["stop"]] = True
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    anchored = texts.join(ask(texts, questions, repeated, np.uint64, ranges), "doc_id")
    found = anchored.mapInArrow(surround, "shard int, doc_id long, start long, part binary").groupBy("shard").applyInPandas(match, "doc_id long, start long, stop long")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
