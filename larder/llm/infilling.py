"""Fill-in-the-middle examples: a text is cut in three parts and the middle moves to the end.

Cuts are drawn in characters, texts are UTF-8 bytes. The places where characters begin are
kept as a compressed set of byte positions in containers of 65,536 bytes, each stored in the
smallest of three forms: runs (plain ASCII), a sorted array (few characters) or a bitmap.
Cumulative sizes lead to the container that holds the n-th character, which then selects its
byte. So both cuts of every text are found without decoding any text.

Form and cuts depend only on ``doc_id`` and the number of characters, so repeated runs give
the same examples. A null or empty text stays plain; a null doc_id is hashed as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.words import slices, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_SET_BITS = _BITS.sum(1, dtype=np.int64)
#: The place of the n-th set bit of every byte value.
_NTH_BIT = np.argsort(1 - _BITS, axis=1, kind="stable")


@dataclass
class Runs:
    """Consecutive positions, each run by its first one; ``before`` counts the positions of earlier runs."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, n: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, n, "right") - 1
        return self.starts[run] + n - self.before[run]

    def rank(self, at: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, at, "left") - 1
        inside = np.append(self.before[1:], self.before[-1] + CONTAINER)
        return np.where(run < 0, 0, np.minimum(self.before[run] + at - self.starts[run], inside[run]))


@dataclass
class Positions:
    """A sorted array of positions."""

    values: np.ndarray

    def select(self, n: np.ndarray) -> np.ndarray:
        return self.values[n].astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, at, "left")


@dataclass
class Bitmap:
    """One bit for every position; ``before`` counts the set bits of earlier bytes."""

    octets: np.ndarray
    before: np.ndarray

    def select(self, n: np.ndarray) -> np.ndarray:
        octet = np.searchsorted(self.before, n, "right") - 1
        return octet * 8 + _NTH_BIT[self.octets[octet], n - self.before[octet]]

    def rank(self, at: np.ndarray) -> np.ndarray:
        octet = np.minimum(at >> 3, len(self.octets) - 1)
        lower = (1 << (at - (octet << 3))) - 1
        return self.before[octet] + _SET_BITS[self.octets[octet] & lower]


def container(flags: np.ndarray) -> Runs | Positions | Bitmap:
    """Store the set positions of one container in its smallest form."""
    size = int(flags.sum())
    edges = np.flatnonzero(np.diff(flags.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if size and 4 * len(starts) <= min(2 * size, CONTAINER // 8):
        return Runs(starts, np.concatenate([[0], np.cumsum(ends - starts)[:-1]]))
    if 2 * size <= CONTAINER // 8:
        return Positions(np.flatnonzero(flags).astype(np.uint16))
    octets = np.packbits(flags, bitorder="little")
    return Bitmap(octets, np.cumsum(_SET_BITS[octets]) - _SET_BITS[octets])


class CharacterStarts:
    """The positions in a UTF-8 buffer at which characters begin."""

    def __init__(self, data: np.ndarray):
        flags = (data & 0xC0) != 0x80
        parts = [flags[at : at + CONTAINER] for at in range(0, len(data), CONTAINER)]
        self.length = len(data)
        self.containers = [container(part) for part in parts]
        self.before = np.concatenate([[0], np.cumsum([part.sum() for part in parts], dtype=np.int64)]).astype(np.int64)

    def _ask(self, which: np.ndarray, question: str, local: np.ndarray) -> np.ndarray:
        found = np.zeros(len(local), np.int64)
        for number in np.unique(which):
            asked = which == number
            found[asked] = getattr(self.containers[number], question)(local[asked])
        return found

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte position."""
        found = np.full(len(at), self.before[-1])
        inside = np.flatnonzero(at < self.length)
        which = at[inside] // CONTAINER
        found[inside] = self.before[which] + self._ask(which, "rank", at[inside] % CONTAINER)
        return found

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte position of each n-th character, from 0; the buffer's end if there is none."""
        found = np.full(len(n), self.length, np.int64)
        inside = np.flatnonzero(n < self.before[-1])
        which = np.searchsorted(self.before, n[inside], "right") - 1
        found[inside] = which * CONTAINER + self._ask(which, "select", n[inside] - self.before[which])
        return found


def _draw(number: int, seed: int) -> Column:
    """The number-th draw of a document: eight hexadecimal digits of the hash of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn (doc_id, text) into training examples; other columns are dropped.

    Returns doc_id, n (characters), form, prefix_chars, middle_chars (null if plain) and
    output. ``psm`` is prefix, suffix, middle; ``spm`` has the suffix first; ``plain`` is the text
    itself, used for the given share of texts and for all that hold one of the marks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (_draw(3, seed) % 100 >= 100 - plain_percent), "plain")
        .when(_draw(4, seed) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    drawn = documents.select("doc_id", text.alias("text"), form.alias("form"), _draw(1, seed).alias("first"), _draw(2, seed).alias("second"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        for batch in slices(batches, limit=CONTAINER * 16):
            data, offsets = text_buffer(batch["text"])
            starts = CharacterStarts(data)
            ranks = starts.rank(offsets)
            n = np.diff(ranks)
            draws = np.sort([batch["first"].to_numpy() % (n + 1), batch["second"].to_numpy() % (n + 1)], axis=0)
            first, second = starts.select(ranks[:-1] + draws[0]), starts.select(ranks[:-1] + draws[1])
            whole, forms, outputs = data.tobytes(), batch["form"].to_pylist(), []
            for form, start, one, two, end in zip(forms, offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist()):
                prefix, middle, suffix = (marks[0], whole[start:one]), (marks[2], whole[one:two]), (marks[1], whole[two:end])
                parts = {"psm": (prefix, suffix, middle), "spm": (suffix, prefix, middle)}.get(form)
                outputs.append(b"".join(part for pair in parts for part in pair) if parts else whole[start:end])
            plain = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), batch["form"], pa.array(draws[0], mask=plain), pa.array(draws[1] - draws[0], mask=plain), pa.array(outputs, pa.binary())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    doc_id = drawn.schema["doc_id"].dataType.simpleString()
    made = drawn.mapInArrow(cut, f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
