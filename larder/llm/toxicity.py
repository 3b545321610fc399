"""Toxicity scores of texts whose insults may be disguised.

Spelling tricks (``1d10t``, ``i d i o t``, ``i.d.i.o.t``, ``idiooot``) are undone as a noisy
channel: every odd-looking span becomes a lattice of the letters that each of its characters
may stand for, and Viterbi picks the path with the best letters under a model of four-letter
sequences counted over the whole corpus. The restored text is scored by its most telling
word or word beginning, learned from labelled rows.

A null text counts as empty, and an empty text scores like any other without telling words.
Rows are scored one by one, so repeated rows and ids don't matter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import ALPHANUMERIC_FOLDED, SLICE_BYTES, find_words, mix, powers, slices, text_buffer

#: What a character may stand for besides itself.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
SEPARATORS = " .-_"
#: Costs in nats: a disguised letter, a separator put between letters, a letter repeated, a symbol left inside a word.
DISGUISED, SPREAD, REPEATED, LEFT = 1.0, 1.0, 1.0, 3.0
#: Symbols of the letter model: 0 is anything but a letter, 1 to 26 are a to z, 27 is any other letter.
SIZE, ORDER = 28, 4
#: About so many labelled rows, picked by the hash of their id, teach which words are telling.
LABELLED_ROWS = 20_000
#: A word counts as if seen in so many more texts with the usual share of toxic ones.
CAUTION = 5
#: A word is ignored unless it explains more than so many toxic texts that other words leave unexplained.
LEAST_EXPLAINED = 1.0
PREFIXES = (4, 5, 6, 7)

_LAST = 0x250


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For code points up to _LAST: the letter model's symbol, white space, and signs that disguise by themselves or before a letter."""
    symbol, space, strong, weak = np.zeros(_LAST + 1, np.int64), *(np.zeros(_LAST + 1, bool) for _ in range(3))
    for code in range(_LAST + 1):
        character = chr(code)
        space[code] = character.isspace()
        if character.isalpha():
            base = unicodedata.normalize("NFD", character.lower())[0]
            symbol[code] = ord(base) - 96 if "a" <= base <= "z" else 27
    symbol[_LAST] = 27
    strong[[ord(c) for c in "0123456789@$"]] = True
    weak[[ord(c) for c in "!|+(*"]] = True
    return symbol, space, strong, weak


SYMBOL, SPACE, STRONG, WEAK = _tables()


def code_points(texts: list[str]) -> np.ndarray:
    """The code points of all texts, each text followed by a line end; those beyond _LAST count as _LAST."""
    joined = "\n".join(texts) + "\n"
    return np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4"), _LAST)


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often each sequence of four symbols occurs in all texts, counted by the tasks and added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**ORDER, np.int64)
        for batch in slices(batches, limit=4 * SLICE_BYTES):
            symbols = SYMBOL[code_points(batch["text"].fill_null("").to_pylist())]
            grams = ((symbols[:-3] * SIZE + symbols[1:-2]) * SIZE + symbols[2:-1]) * SIZE + symbols[3:]
            total += np.bincount(grams, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "gram long, n long")
    rows = counted.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SIZE**ORDER)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Nats that a symbol costs after each three symbols; longer contexts fall back on shorter ones."""
    cost = np.full(SIZE, 1 / SIZE)
    for order in range(1, ORDER + 1):
        n = counts.reshape(-1, SIZE**order).sum(0).reshape(-1, SIZE)
        kinds = (n > 0).sum(1, keepdims=True) + 1
        shorter = np.tile(cost.reshape(-1, SIZE), (len(n) // (cost.size // SIZE), 1))
        cost = (n + kinds * shorter) / (n.sum(1, keepdims=True) + kinds)
    return -np.log(cost).reshape(-1).astype(np.float32)


def restore_span(span: str, costs: np.ndarray) -> str:
    """The most likely wording of a span: the cheapest path through the letters its characters may stand for."""
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    previous = ""
    for character in span:
        code = min(ord(character), _LAST)
        symbol = int(SYMBOL[code])
        found: dict[int, tuple[float, tuple | None]] = {}
        emitted = [(character, symbol, 0.0 if symbol or character in SEPARATORS else LEFT)]
        emitted += [(letter, ord(letter) - 96, DISGUISED) for letter in DISGUISES.get(character, "")]
        dropped = SPREAD if character in SEPARATORS else REPEATED if symbol and character.lower() == previous else None
        for state, (spent, path) in paths.items():
            for letter, number, extra in emitted:
                cost = spent + extra + float(costs[state * SIZE + number])
                target = (state * SIZE + number) % SIZE ** (ORDER - 1)
                if target not in found or cost < found[target][0]:
                    found[target] = (cost, (letter, path))
            if dropped is not None and (state not in found or spent + dropped < found[state][0]):
                found[state] = (spent + dropped, path)
        paths, previous = found, character.lower()
    end = lambda state: paths[state][0] + float(costs[state * SIZE])
    path, letters = paths[min(paths, key=end)][1], []
    while path is not None:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


def odd_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the spans that may be disguised: tokens with signs for letters, separators
    between single letters or letters three times in a row, and runs of three single letters and more."""
    letter, space = SYMBOL[points] > 0, SPACE[points]
    shift = lambda flags, by: np.concatenate([np.zeros(by, bool), flags[:-by]]) if by > 0 else np.concatenate([flags[-by:], np.zeros(-by, bool)])
    same = np.concatenate([[False], points[1:] == points[:-1]])
    third = same & shift(same, 1)
    tripled = third | shift(third, -1) | shift(third, -2)
    before, after = shift(letter, 1), shift(letter, -1)
    dotted = np.isin(points, [ord(c) for c in SEPARATORS[1:]]) & before & after
    odd = (STRONG[points] & (before | after) | WEAK[points] & after) & ~tripled | third & letter | dotted & shift(dotted, 2)
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(~space & np.concatenate([space[1:], [True]])) + 1
    if not len(starts):
        return starts, ends
    marked = np.concatenate([[0], np.cumsum(odd)])
    flagged = marked[ends] > marked[starts]
    single = (ends - starts == 1) & letter[starts]
    near = np.concatenate([[False], (starts[1:] - ends[:-1] == 1) & (points[ends[:-1]] == 32)])
    joined = single & near & np.concatenate([[False], single[:-1]])
    heads = np.flatnonzero(~joined)  # a token and the single letters that follow it
    sizes = np.diff(np.concatenate([heads, [len(starts)]]))
    chosen = (sizes > 2) | flagged[heads]
    return starts[heads[chosen]], ends[(heads + sizes - 1)[chosen]]


def restore_texts(texts: list[str], restore) -> tuple[list[str], list[list[str]]]:
    """Texts with their odd spans restored, and the words that this brought out."""
    starts, ends = odd_spans(code_points(texts))
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    owner = np.searchsorted(bounds, starts, "right") - 1
    out, changed = list(texts), [[] for _ in texts]
    for number in np.unique(owner):
        text, parts, at = texts[number], [], 0
        for i in np.arange(*np.searchsorted(owner, [number, number + 1])):
            start, end = int(starts[i] - bounds[number]), int(ends[i] - bounds[number])
            span = text[start:end]
            better = restore(span)
            if better != span:
                parts += [text[at:start], better]
                at = end
                changed[number].append(better)
        out[number] = "".join(parts) + text[at:]
    return out, changed


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row that each lies in."""
    data, offsets = text_buffer(column)
    starts, ends, bounds = find_words(data, offsets, ALPHANUMERIC_FOLDED)
    up, down = powers(1 << max(SLICE_BYTES, len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(ALPHANUMERIC_FOLDED.values()[data] * up[: len(data)], out=total[1:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes, rows = [mix((total[ends] - total[starts]) * down[starts])], [row]
    for size in PREFIXES:
        longer = np.flatnonzero(ends - starts > size)
        first = starts[longer]
        hashes.append(mix((total[first + size] - total[first]) * down[first]))
        rows.append(row[longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows)


def known_words(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``words`` each row holds: pairs of row and place in ``words``, each once."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    listed = np.zeros(1 << 16, bool)
    listed[words & 0xFFFF] = True
    hashes, rows = word_features(column)
    maybe = np.flatnonzero(listed[hashes & 0xFFFF])
    at = np.minimum(np.searchsorted(words, hashes[maybe]), len(words) - 1)
    right = words[at] == hashes[maybe]
    pairs = np.unique(rows[maybe][right] * np.int64(len(words)) + at[right])
    return pairs // len(words), pairs % len(words)


def needed_words(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int, steps: int = 500) -> np.ndarray:
    """Which words get a weight in a sparse logistic regression with weights of 0 and more.

    ``rows`` and ``words`` say which row of ``toxic`` holds which word. Words that merely occur
    beside an insult, as in copies of one toxic text, end with no weight.
    """
    weights, bias = np.zeros(n_words), 0.0
    curve = 0.25 * np.bincount(words, np.bincount(rows, minlength=len(toxic))[rows] + 1, n_words) + 1e-9
    level = max(1.0, 0.25 * (np.bincount(rows, minlength=len(toxic)) + 1).sum())
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        left = toxic - 1 / (1 + np.exp(-ahead_bias - np.bincount(rows, ahead[words], len(toxic))))
        renewed = np.maximum(0, ahead + (np.bincount(words, left[rows], n_words) - LEAST_EXPLAINED) / curve)
        renewed_bias, faster = ahead_bias + left.sum() / level, (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = renewed + (pace - 1) / faster * (renewed - weights)
        ahead_bias = renewed_bias + (pace - 1) / faster * (renewed_bias - bias)
        weights, bias, pace = renewed, renewed_bias, faster
    return weights > 0


@dataclass
class Model:
    """Letter costs, the hashes of the telling words, in order, with the share of toxic texts among
    those that hold them, and that share among texts without any."""

    costs: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    otherwise: float


def fit(documents: DataFrame, labelled: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Model:
    """Count letters over all ``documents`` and learn telling words from (doc_id, text, toxic).

    At most about ``labelled_rows`` labelled rows are read, picked by the hash of their id.
    Without any toxic one, every text scores 0.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    known = labelled.agg(F.count("*").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("toxic")).first()
    share = min(1.0, labelled_rows / max(1, known["n"]))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).drop("doc_id").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 * SLICE_BYTES):
            hashes, rows = word_features(batch["text"])
            order = np.lexsort((rows, hashes))
            hashes, rows = hashes[order], rows[order]
            first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[: len(hashes)]
            hashes, toxic = hashes[first], batch["toxic"].to_numpy()[rows[first]]
            words, at, texts = np.unique(hashes, return_index=True, return_counts=True)
            sums = np.add.reduceat(toxic, at) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(texts.astype(np.int64)), pa.array(sums.astype(np.int64))], names=["word", "texts", "toxic"])

    seen = sample.mapInArrow(count, "word long, texts long, toxic long").groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    precision = (F.col("toxic") + F.lit(CAUTION * known["toxic"])) / (F.col("texts") + CAUTION)
    found = seen.select("word", precision.alias("share")).where("share >= 0.5").orderBy("word").toArrow()
    telling, shares = found["word"].to_numpy(), found["share"].to_numpy()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, words = known_words(batch["text"], telling)
            held = pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32), pa.array(words.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], held], names=["toxic", "words"])

    held = sample.mapInArrow(find, "toxic int, words array<int>").toArrow().combine_chunks()
    toxic, words = held["toxic"].to_numpy(), held["words"].combine_chunks()
    rows = np.repeat(np.arange(len(toxic)), words.value_lengths().to_numpy())
    words = words.flatten().to_numpy()
    needed = needed_words(rows, words, toxic, len(telling))
    without = np.ones(len(toxic), bool)
    for word in sorted(np.flatnonzero(needed), key=lambda word: (-shares[word], word)):
        left = rows[words == word]
        left = left[without[left]]  # texts that no more telling word explains
        needed[word] = 2 * toxic[left].sum() >= len(left)
        without[left] = ~needed[word]
    otherwise = toxic[without].sum() / max(1, without.sum())
    return Model(letter_costs(letter_counts(documents)), telling[needed], shares[needed], min(0.49, float(otherwise)))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add score (0 to 1) and restored_words, the wordings found for disguised spans, to (text) and any further columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score", "restored_words")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        restore = lru_cache(maxsize=1 << 16)(lambda span: restore_span(span, known.costs))
        for batch in slices(batches):
            texts, changed = restore_texts(batch["text"].cast(pa.string()).fill_null("").to_pylist(), restore)
            rows, words = known_words(pa.array(texts, pa.string()), known.words)
            found = np.full(batch.num_rows, known.otherwise)
            np.maximum.at(found, rows, known.shares[words])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(changed, pa.list_(pa.string()))], names=[*batch.schema.names, "score", "restored_words"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{types}, score double, restored_words array<string>")
