"""Encode text into SentencePiece ids and decode it back, exactly.

A word is a run of blanks with all that follows up to the next blank; every text starts with
one more blank. A word's possible segmentations form a lattice: every substring of bounded
length that equals a piece is an edge. The lattice is relational. Substrings are exploded,
joined to the piece table and grouped by word, and a fold over each word's edges picks the path:

- In a unigram model, edges are taken by position, and the path with the best score wins (Viterbi).
- A BPE model defines its ids by the order of its merges, which no sum of scores along a path
  reproduces. There, edges are taken by the rank of their piece, and one joins the two parts
  it spans if these are what earlier merges left.

Frequent words are encoded once by this lattice, and sent to the tasks that encode whole texts.
A word counts as frequent if it makes up one part in ``FREQUENT`` of all words or more, so
there are never more than ``FREQUENT`` of them. The tasks fold the lattice of any rarer word
by themselves under the same rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import slices

#: What a model file writes for a blank.
MARK = "▁"
FREQUENT = 1 << 21
#: Words longer than this, in characters, stay out of the table of frequent words: the fold keeps their cuts in one long.
TABLE_WORD = 61
#: How many words a task encodes in one step, and how many bytes of text it cuts into words.
WORDS_AT_ONCE = 20_000
TEXT_AT_ONCE = 1 << 20
#: A character without a piece is written as its bytes, each this much worse than the worst piece.
PENALTY = 10.0
#: The blank that ends a word; further ones belong to the next word.
BREAK = r"(?<=[^ ]) "


@dataclass(frozen=True)
class Pieces:
    """Scores and ids of the ordinary pieces, the id of byte 0, and the bytes that each id stands for.

    Pieces are written with plain blanks, so a model's mark for them is text like any other. With ``merges``, the scores rank the merges of a BPE model.
    """

    table: dict[str, tuple[float, int]]
    first_byte: int
    texts: tuple[bytes, ...]
    merges: bool = False

    @property
    def longest(self) -> int:
        return max(map(len, self.table))

    @property
    def byte_score(self) -> float:
        return min(score for score, _ in self.table.values()) - PENALTY


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A unigram model stores log probabilities, a BPE model the ranks of its merges. Blanks may
    only begin a piece, for words are cut before them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = [i for i in range(len(names)) if model.is_byte(i)]
    if len(byte_ids) != 256 or byte_ids[-1] - byte_ids[0] != 255:
        raise ValueError("the model has no consecutive pieces for the 256 bytes")
    ordinary = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ordinary = [i for i in ordinary if MARK not in names[i].lstrip(MARK)]
    ranked = max(model.get_score(i) for i in ordinary) == 0 or min(model.get_score(i) for i in ordinary) < -1000
    table = {names[i].replace(MARK, " "): (model.get_score(i), i) for i in ordinary}
    if " " not in table:
        raise ValueError("the model has no piece for a blank")
    texts = [b""] * len(names)
    for name, (_, i) in table.items():
        texts[i] = name.encode()
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    return Pieces(table, byte_ids[0], tuple(texts), ranked)


#: The ids of the best-scored path: the best way to every position, from edges by stop and start.
BEST_PATH = """
    aggregate(sequence(1, size), array(named_struct('score', 0D, 'ids', cast(array() as array<int>))), (best, at) -> concat(best, array(
        aggregate(filter(edges, e -> e.stop = at), named_struct('score', -1e300D, 'ids', cast(array() as array<int>)), (top, e) ->
            if(best[e.start].score + e.score > top.score,
               named_struct('score', best[e.start].score + e.score, 'ids', concat(best[e.start].ids, e.ids)), top)))))[size].ids
"""
#: The cuts that merging leaves, as bits: an edge whose ends are cuts removes the cut between them if there is just one.
LEFT_CUTS = """
    aggregate(edges, shiftleft(1L, size + 1) - 1, (cuts, e) ->
        if((cuts & e.ends) = e.ends and bit_count(cuts & e.inner) = 1, cuts & ~e.inner, cuts))
"""
#: The ids of the edges from one cut to the next, in the order of the text.
BETWEEN_CUTS = """
    flatten(transform(array_sort(transform(filter(edges, e -> (cuts & e.ends) = e.ends and (cuts & e.inner) = 0),
                                           e -> named_struct('start', e.start, 'ids', e.ids))), e -> e.ids))
"""


def segment_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The segmentation of each distinct word of 1 to ``TABLE_WORD`` characters: (word) to (word, ids).

    Of equally good paths in a unigram model, the one whose last differing piece is longer wins.
    """
    spark = words.sparkSession
    table = spark.createDataFrame([(name, *found) for name, found in pieces.table.items()], "piece string, score double, id int")
    spans = words.select("word", F.length("word").alias("size")).select(
        "word", "size", F.explode(F.expr("sequence(0, size - 1)")).alias("start")
    ).select("word", "size", "start", F.explode(F.expr(f"sequence(start + 1, least(size, start + {pieces.longest}))")).alias("stop"))
    spans = spans.withColumn("piece", F.expr("substring(word, start + 1, stop - start)"))
    octets = F.expr(f"transform(sequence(1, octet_length(piece)), i -> {pieces.first_byte} + cast(conv(substring(hex(piece), 2 * i - 1, 2), 16, 10) as int))")
    # The piece table is as small as the model's vocabulary, whatever the corpus.
    edges = spans.join(F.broadcast(table), "piece", "left").where("id is not null or stop = start + 1").select(
        "word", "size", "start", "stop",
        F.when(F.col("id").isNull(), F.octet_length("piece") * F.lit(pieces.byte_score)).otherwise(F.col("score")).alias("score"),
        F.when(F.col("id").isNull(), octets).otherwise(F.array("id")).alias("ids"),
    )
    if pieces.merges:
        ends, inner = F.expr("shiftleft(1L, start) | shiftleft(1L, stop)"), F.expr("shiftleft(1L, stop) - shiftleft(1L, start + 1)")
        edge = F.struct((-F.col("score")).alias("rank"), "stop", (-F.col("start")).alias("back"), "start", ends.alias("ends"), inner.alias("inner"), "ids")
    else:
        edge = F.struct("stop", "start", "score", "ids")
    lattice = edges.groupBy("word", "size").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    if pieces.merges:
        return lattice.withColumn("cuts", F.expr(LEFT_CUTS)).select("word", F.expr(BETWEEN_CUTS).alias("ids"))
    return lattice.select("word", F.expr(BEST_PATH).alias("ids"))


def best_path(pieces: Pieces) -> Callable[[str], list[int]]:
    """A function from a word to its ids in a unigram model, by the rules of ``segment_words``."""
    table, longest, byte_score = pieces.table, pieces.longest, pieces.byte_score

    def segment(word: str) -> list[int]:
        best: list[tuple[float, int, int | None]] = [(0.0, 0, None)]
        for stop in range(1, len(word) + 1):
            top = (-1e300, 0, None)
            for start in range(max(0, stop - longest), stop):
                found = table.get(word[start:stop])
                if found:
                    score = best[start][0] + found[0]
                    if score > top[0]:
                        top = (score, start, found[1])
                elif start == stop - 1:
                    score = best[start][0] + len(word[start].encode()) * byte_score
                    if score > top[0]:
                        top = (score, start, None)
            best.append(top)
        ids, stop = [], len(word)
        while stop:
            _, start, piece = best[stop]
            ids += [piece] if piece is not None else [pieces.first_byte + b for b in reversed(word[start:stop].encode())]
            stop = start
        return ids[::-1]

    return segment


def merged_parts(pieces: Pieces) -> Callable[[str], list[int]]:
    """A function from a word of any length to its ids in a BPE model, by the rules of ``segment_words``."""
    table, longest = pieces.table, pieces.longest

    def segment(word: str) -> list[int]:
        size = len(word)
        spans = ((start, stop, table.get(word[start:stop])) for start in range(size) for stop in range(start + 2, min(size, start + longest) + 1))
        # The next cut after each; 0 where merging removed the cut.
        after = [*range(1, size + 1), 0]
        for _, stop, back in sorted((-found[0], stop, -start) for start, stop, found in spans if found):
            middle = after[-back]
            if middle and middle < size and after[middle] == stop:
                after[-back], after[middle] = stop, 0
        ids, start = [], 0
        while start < size:
            part = word[start : after[start]]
            ids += [table[part][1]] if part in table else [pieces.first_byte + b for b in part.encode()]
            start = after[start]
        return ids

    return segment


class MergedWords:
    """The lattice of many words of up to ``TABLE_WORD`` characters at once, in a BPE model, by the rules of ``segment_words``."""

    def __init__(self, pieces: Pieces) -> None:
        beginnings = sorted({name[:n] for name in pieces.table for n in range(1, len(name) + 1)})
        number = {"": 0} | {name: n for n, name in enumerate(beginnings, 1)}
        steps = np.array([number[name[:-1]] << 21 | ord(name[-1]) for name in beginnings])
        order = np.argsort(steps)
        self.steps, self.next = steps[order], order + 1
        self.ids = np.array([-1, *(pieces.table[name][1] if name in pieces.table else -1 for name in beginnings)], np.int32)
        scores = np.array([0.0, *(-pieces.table[name][0] if name in pieces.table else 0.0 for name in beginnings)])
        self.ranks = np.unique(scores, return_inverse=True)[1]
        self.longest, self.first_byte = pieces.longest, pieces.first_byte

    def edges(self, letters: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, starts and piece numbers of all substrings that are pieces; ``room`` is how many letters a word has from each on."""
        at, node = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        for length in range(1, self.longest + 1):
            fits = room[at] >= length
            at, node = at[fits], node[fits]
            step = node << 21 | letters[at + length - 1]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, node = at[known], self.next[place[known]]
            whole = self.ids[node] >= 0
            yield length, at[whole], node[whole]

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        text = "".join(words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(word) for word in words])
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - first[owner]
        ids, keys = np.full((self.longest + 1, len(letters)), -1, np.int32), []
        for length, at, node in self.edges(letters, sizes[owner] - place):
            ids[length, at] = self.ids[node]
            if length > 1:
                keys.append(((owner[at] << 24 | self.ranks[node]) << 6 | place[at] + length) << 6 | length)
        keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
        stop = keys >> 6 & 63
        start, one = stop - (keys & 63), np.int64(1)
        ends, inner = one << start | one << stop, (one << stop) - (one << start + 1)
        bounds = np.searchsorted(keys >> 36, np.arange(len(words) + 1))
        cuts = (one << sizes + 1) - 1
        turn, last = bounds[:-1], bounds[1:]
        left = np.flatnonzero(turn < last)
        turn, last = turn[left], last[left]
        while len(left):
            now = cuts[left]
            joins = ((now & ends[turn]) == ends[turn]) & (np.bitwise_count(now & inner[turn]) == 1)
            cuts[left] = np.where(joins, now & ~inner[turn], now)
            turn = turn + 1
            more = turn < last
            left, turn, last = left[more], turn[more], last[more]
        parts = np.flatnonzero(cuts[owner] >> place & 1)
        found = ids[np.diff(np.append(parts, len(letters))), parts]
        octets = np.frombuffer(text.encode(), np.uint8)
        heads = np.append(np.flatnonzero((octets & 0xC0) != 0x80), len(octets))
        many = np.where(found >= 0, 1, heads[parts + 1] - heads[parts])
        offsets = np.append(0, np.cumsum(many))
        which = np.repeat(np.arange(len(parts)), many)
        octet = octets[heads[parts[which]] + np.arange(offsets[-1]) - offsets[which]]
        result = np.where(found[which] >= 0, found[which], self.first_byte + octet.astype(np.int32)).astype(np.int32).tobytes()
        edges = (4 * offsets[np.searchsorted(parts, np.append(first, len(letters)))]).tolist()
        return [result[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def word_encoder(pieces: Pieces) -> Callable[[list[str]], dict[str, bytes]]:
    """A function from distinct words, without the blank before each, to their ids as the bytes of 32-bit numbers."""
    one = (merged_parts if pieces.merges else best_path)(pieces)
    many = MergedWords(pieces) if pieces.merges else None

    def encode_words(words: list[str]) -> dict[str, bytes]:
        short = [word for word in words if len(word) < TABLE_WORD] if many else []
        found = {}
        for start in range(0, len(short), WORDS_AT_ONCE):
            some = short[start : start + WORDS_AT_ONCE]
            found.update(zip(some, many([" " + word for word in some]), strict=True))
        return found | {word: np.array(one(" " + word), np.int32).tobytes() for word in words if word not in found}

    return encode_words


def frequent_words(documents: DataFrame, parts: int = FREQUENT) -> DataFrame:
    """Words that make up at least one part in ``parts`` of all words, so at most ``parts`` of them."""
    cut = F.when(F.contains(F.concat(F.lit(" "), "text"), F.lit("  ")), F.split("text", BREAK)).otherwise(F.split("text", " "))
    words = documents.select(F.explode(cut).alias("word")).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 0
    return words.where((F.col("n") * parts >= total) & (F.length("word") < TABLE_WORD)).select(F.concat(F.lit(" "), "word").alias("word"))


def encode(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the piece ids of each whole text to (doc_id, text) and any further columns.

    The column ids replaces one of that name. Null and empty texts have no ids.
    """
    context = documents.sparkSession.sparkContext
    table = segment_words(frequent_words(documents), pieces).toArrow()
    known = {word[1:]: np.array(ids, np.int32).tobytes() for word, ids in zip(table["word"].to_pylist(), table["ids"].to_pylist(), strict=True)}
    shared = context.broadcast((known, pieces))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = shared.value
        encode_words, cut = word_encoder(pieces), re.compile(BREAK).split
        for batch in slices(batches, limit=TEXT_AT_ONCE):
            texts = batch["text"].to_pylist()
            words = [[] if not text else cut(text) if text[0] == " " or "  " in text else text.split(" ") for text in texts]
            rare = encode_words([word for word in set().union(*words) if word not in known])
            found = [b"".join([known.get(word) or rare[word] for word in some]) for some in words]
            ends = np.append(0, np.cumsum([len(x) // 4 for x in found])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    kept = documents.drop("ids")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scan, f"{types}, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add decoded, the text that the ids stand for, to rows with a column ids; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces.texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [None if ids is None else b"".join(map(piece, ids))[1:].decode() for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scan, f"{types}, decoded string")

