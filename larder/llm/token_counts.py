"""Count word pieces with a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary piece at each point of a word. The
automaton reads every byte of a word once. Its states are the nodes of the vocabulary trie.
Where a node has no child for the next byte, its failure link leads to the node of what is
left after the longest pieces are cut off, and the number of pieces cut off was counted
beforehand. Only counts are kept, never pieces. All words of a batch advance together, one
byte at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import ALPHANUMERIC_FOLDED, PUNCTUATION, find_words, slices, text_buffer

#: The symbol after a word's last byte; pieces that end a word end with it.
END = 256
WORD_END = "</w>"


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[tuple[int, ...], ...]:
    """Pieces of a tokenizer JSON file as byte sequences, with END where a piece ends a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters, pieces = byte_letters(), []
    for piece in vocabulary:
        body = piece.removesuffix(WORD_END)
        if body and all(c in letters for c in body):
            pieces.append(tuple(letters[c] for c in body) + ((END,) if body != piece else ()))
    return tuple(pieces)


class Automaton:
    """Next state and completed pieces for every state and symbol, packed into one table.

    State 0 is the trie's root and the last state is that of words no pieces can spell.
    ``rest`` counts the pieces of what a state still holds when its word is over; END alone is
    no piece, so a piece that may stand inside words can also finish one.
    """

    SHIFT = 24

    def __init__(self, pieces: tuple[tuple[int, ...], ...]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for symbols in (*pieces, (END,)):
            node = 0
            for symbol in symbols:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][symbol]
            whole[node] = True
        lost = len(children)
        self.lost, self.rest = lost, np.zeros(lost + 1, np.int64)
        table = np.full((lost + 1, END + 1), lost, np.int32)
        for symbol, child in children[0].items():
            table[0, symbol] = child
        fail, popped = [lost] * lost, [0] * lost
        level = [(0, symbol, child) for symbol, child in children[0].items()]
        while level:
            for parent, symbol, node in level:
                if whole[node]:
                    fail[node], popped[node] = 0, int(children[0].get(END) != node)
                elif fail[parent] != lost:
                    move = int(table[fail[parent], symbol])
                    fail[node] = move & ((1 << self.SHIFT) - 1)
                    popped[node] = popped[parent] + (move >> self.SHIFT)
                if fail[node] != lost:
                    table[node] = table[fail[node]] + (popped[node] << self.SHIFT)
                    self.rest[node] = popped[node] + self.rest[fail[node]]
                for following, child in children[node].items():
                    table[node, following] = child
            level = [(node, s, c) for _, _, node in level for s, c in children[node].items()]
        self.table = table.reshape(-1)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``; a word that cannot be spelled counts as one."""
        order = np.argsort(starts - ends, kind="stable")
        at, sizes = starts[order], (ends - starts)[order]
        state, found = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for step in range(int(sizes[0]) + 1 if len(sizes) else 0):
            reading = np.searchsorted(-sizes, -step, "left")  # longer words stand first
            over = np.searchsorted(-sizes, -step, "right")
            symbols = np.full(over, END)
            symbols[:reading] = data[at[:reading] + step]
            move = self.table[state[:over] * (END + 1) + symbols]
            state[:over] = move & ((1 << self.SHIFT) - 1)
            found[:over] += move >> self.SHIFT
        found += self.rest[state]
        found[state == self.lost] = 1
        back = np.empty_like(found)
        back[order] = found
        return back


@lru_cache(maxsize=1)
def automaton(pieces: tuple[tuple[int, ...], ...]) -> Automaton:
    """The automaton of a vocabulary, built once in each Python worker."""
    return Automaton(pieces)


def count_tokens(documents: DataFrame, vocabulary: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Word and piece counts of every whole text: doc_id, n_words, n_tokens.

    Texts are lower-cased. A word is a run of letters, digits and characters beyond ASCII, or a
    run of ASCII punctuation; white space and control characters only separate. Null and empty
    texts count 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value)
        for batch in slices(batches):
            data, offsets = text_buffer(batch["text"])
            words, tokens = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for alphabet in (ALPHANUMERIC_FOLDED, PUNCTUATION):
                starts, ends, bounds = find_words(data, offsets, alphabet)
                total = np.append(0, np.cumsum(machine.count(data, starts, ends)))
                words += np.diff(bounds)
                tokens += np.diff(total[bounds])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(tokens)], names=["doc_id", "n_words", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, n_words long, n_tokens long")
