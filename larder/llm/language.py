"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts of up to three bytes with the counts of the bytes
that followed. A byte unseen after a context escapes to the next shorter one, with the seen
bytes excluded there, down to a uniform share of all 256 bytes. Statistics are frozen after
training, so the probability of every byte after every context is fixed and a text's code
length is the sum of table entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import slices, text_buffer

ORDER = 3
#: About so many labelled documents, picked by the hash of their id, train each language.
DOCUMENTS_PER_LANGUAGE = 300
UNDETERMINED = "und"


@dataclass
class Model:
    """Code lengths in bits. ``rows`` maps three preceding symbols to a context, ``bits[context, symbol]`` has one per language."""

    languages: list[str]
    symbols: np.ndarray
    rows: np.ndarray
    bits: np.ndarray


def contexts(symbols: np.ndarray, offsets: np.ndarray, size: int, order: int) -> np.ndarray:
    """The ``order`` symbols before each position as one number; symbol 0 stands before a text's start."""
    found = np.zeros(len(symbols), np.int64)
    place = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(order, 0, -1):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = symbols[:-back] if len(symbols) > back else symbols[:0]
        found = found * size + np.where(place >= back, before, 0)
    return found


def train(texts: dict[str, pa.Array]) -> Model:
    """Fit one context tree per language; symbol 0 is any byte that no training text holds."""
    languages = sorted(texts)
    buffers = [text_buffer(texts[name]) for name in languages]
    seen = np.unique(np.concatenate([np.unique(data) for data, _ in buffers]))
    size = len(seen) + 1
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, size)
    shares = np.full(size, 1 / 256)
    shares[0] = (256 - len(seen)) / 256
    table = np.repeat(shares[None, :, None], len(languages), axis=2)  # of contexts of no byte
    for order in range(ORDER + 1):
        pairs = [np.unique(contexts(symbols[data], at, size, order) * size + symbols[data], return_counts=True) for data, at in buffers]
        known = np.arange(size**order) if order < ORDER else np.unique(np.concatenate([keys // size for keys, _ in pairs]))
        shorter, table = table, table[known % size ** max(0, order - 1)]
        for j, (keys, times) in enumerate(pairs):
            n = np.zeros((len(known), size))
            n[np.searchsorted(known, keys // size), keys % size] = times
            total, distinct = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
            below = np.where(n > 0, 0, table[:, :, j])  # the shorter context without the bytes seen here
            escaped = distinct * below / np.maximum(below.sum(1, keepdims=True), 1e-12)
            table[:, :, j] = np.where(total > 0, (n + escaped) / np.maximum(total + distinct, 1), table[:, :, j])
    rows = len(known) + np.arange(size**ORDER, dtype=np.int32) % size ** (ORDER - 1)  # unseen: the last two bytes
    rows[known] = np.arange(len(known))
    bits = -np.log2(np.maximum(np.concatenate([table, shorter]), 1e-12)).astype(np.float32)
    return Model(languages, symbols, rows.astype(np.int32), bits.reshape(-1, len(languages)))


def code_lengths(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Bits that each language's model needs for each text."""
    symbols, size = model.symbols[data], int(model.symbols.max()) + 1
    costs = model.bits[model.rows[contexts(symbols, offsets, size, ORDER)] * np.int64(size) + symbols]
    found = np.zeros((len(offsets) - 1, len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        found[filled] = np.add.reduceat(costs, offsets[filled], axis=0, dtype=np.float64)
    return found


def fit(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model | None:
    """Train on about ``documents_per_language`` rows of each language of (doc_id, text, lang).

    A row is picked if the hash of its id lies below its language's share, so the expected
    sample is bounded however large the table is. Returns None if nothing is labelled.
    """
    labelled = labelled.where("lang is not null and text <> ''")
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    picked = F.lit(False)
    for name, n in totals.items():
        share = min(1.0, documents_per_language / n)
        picked = picked | ((F.col("lang") == name) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    sample = labelled.where(picked).select("lang", F.col("text").cast("string")).toArrow().combine_chunks()
    names = np.array(sample["lang"].to_pylist(), object)
    texts = {name: sample["text"].filter(pa.array(names == name)).combine_chunks() for name in set(names)}
    return train(texts) if texts else None


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred, score and bits_per_byte to (doc_id, text) and any further columns.

    lang_pred is `und`, with score 0, if the text is null or has no letter or there is no
    model. Otherwise score is the probability of the chosen language given equal priors, and
    bits_per_byte the length of its code, which is high for text unlike any training language.
    Equal code lengths go to the first language by name.
    """
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})
    shared = documents.sparkSession.sparkContext.broadcast(model)
    worded = "has_letter_"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array(known.languages, object)
        for batch in slices(batches):
            data, offsets = text_buffer(batch["text"])
            bits = code_lengths(data, offsets, known)
            best = bits.argmin(1)
            least = bits[np.arange(len(bits)), best]
            odds = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            able = batch[worded].to_numpy(zero_copy_only=False)
            columns = [batch.column(i) for i in range(batch.num_columns - 1)] + [
                pa.array(np.where(able, names[best], UNDETERMINED), pa.string()),
                pa.array(np.where(able, 1 / odds, 0.0)),
                pa.array(least / np.maximum(np.diff(offsets), 1), mask=~able),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1] + ["lang_pred", "score", "bits_per_byte"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = documents.drop("lang_pred", "score", "bits_per_byte")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.withColumn(worded, lettered).mapInArrow(predict, f"{types}, lang_pred string, score double, bits_per_byte double")
