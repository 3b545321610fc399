"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The join follows vertical partitioning. The global order of all n-grams, that of their
hashes, is cut into fragments, each fragment counts the overlap of two documents in its own
stretch, and the counts are summed per pair.

1. ``ngram_sets`` finds the n-grams that occur in several documents. A document needs 75 %
   of its n-grams in any partner, so one with fewer shared n-grams has no link and leaves
   here with all its rows; on ordinary text that is most of the corpus.
2. Documents with equal sets become one class, held by its smallest id.
3. Two linked classes share one of the rarest n-grams of both (the prefix filter). Within the
   classes of such an n-gram, each is compared with a few hubs, and the links found join
   them into components. Only classes that are still apart are compared directly, so a group
   of thousands of near copies never becomes all its pairs.
4. A sketch of 512 parity bits per class bounds from below how far two sets differ, so most
   pairs without a link are gone before any set is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.words import SPACED_FOLDED, Alphabet, cut_words, mix, ngram_hashes, ngrams, slices, text_buffer

#: Texts whose n-grams one exchange row group carries, in bytes, and its most documents, which are numbered in 16 bits.
BLOCK_BYTES = 24 << 20
BLOCK_DOCUMENTS = 60_000
HUBS = 4
HUB_PASSES = 2
SKETCH_LONGS = 8


def distinct_ngrams(batch: pa.RecordBatch, n: int, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes per document, and how many each document has.

    A document of fewer than n words has its whole word sequence as its one n-gram.
    """
    words = cut_words(*text_buffer(batch["text"]), alphabet)
    at, hashes = ngrams(words, n)
    bounds = np.searchsorted(at, words.bounds)
    counts = words.counts()
    parts = []
    for d in range(len(counts)):
        if counts[d] >= n:
            parts.append(np.unique(hashes[bounds[d] : bounds[d + 1]]))
        elif counts[d]:
            parts.append(ngram_hashes(words.hashes[words.bounds[d] : words.bounds[d + 1]], int(counts[d])))
        else:
            parts.append(hashes[:0])
    return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


def parity_sketches(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of parity bits per set; set d is ``hashes[cuts[d]:cuts[d + 1]]``.

    Every value flips one bit, so two rows differ in no more bits than the sets in values.
    """
    mixed = mix(hashes.view(np.uint64))
    place, bit = mixed % np.uint64(SKETCH_LONGS), np.uint64(1) << (mixed >> np.uint64(8)) % np.uint64(64)
    filled = np.flatnonzero(np.diff(cuts))
    rows = np.zeros((len(cuts) - 1, SKETCH_LONGS), np.uint64)
    if len(filled):
        for k in range(SKETCH_LONGS):
            rows[filled, k] = np.bitwise_xor.reduceat(np.where(place == np.uint64(k), bit, np.uint64(0)), cuts[filled])
    return rows.view(np.int64)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash; with the hash range they still tell n-grams apart."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack_hashes(packed: bytes, hash_range: int) -> np.ndarray:
    """Hashes whose lower 16 bits are those of their range."""
    full = np.empty((len(packed) // 6, 8), np.uint8)
    full[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    full[:, :2] = np.array([hash_range % (1 << 16)], np.uint16).view(np.uint8)
    return full.view(np.uint64).ravel()


def pack_owners(owners: np.ndarray) -> bytes:
    """Ascending numbers as steps, all lower bytes before all upper ones, which are mostly zero and compress well."""
    return np.diff(owners, prepend=np.uint16(0)).view(np.uint8).reshape(-1, 2).T.tobytes()


def unpack_owners(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(2, -1).T).view(np.uint16).ravel()
    return np.cumsum(steps, dtype=np.uint16)


def _blocks(batches: Iterator[pa.RecordBatch], n: int, alphabet: Alphabet) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, set sizes and concatenated sets of consecutive documents."""
    ids, sizes, sets, held = [], [], [], 0
    short = (part.slice(at, BLOCK_DOCUMENTS) for part in slices(batches) for at in range(0, part.num_rows, BLOCK_DOCUMENTS))
    for batch in short:
        if ids and sum(map(len, ids)) + batch.num_rows > BLOCK_DOCUMENTS:
            yield np.concatenate(ids), np.concatenate(sizes), np.concatenate(sets)
            ids, sizes, sets, held = [], [], [], 0
        hashes, counts = distinct_ngrams(batch, n, alphabet)
        ids.append(batch["doc_id"].to_numpy())
        sizes.append(counts)
        sets.append(hashes)
        held += batch["text"].nbytes
        if held >= BLOCK_BYTES:
            yield np.concatenate(ids), np.concatenate(sizes), np.concatenate(sets)
            ids, sizes, sets, held = [], [], [], 0
    if ids:
        yield np.concatenate(ids), np.concatenate(sizes), np.concatenate(sets)


def ngram_sets(documents: DataFrame, n: int, least_share: float, alphabet: Alphabet = SPACED_FOLDED) -> DataFrame:
    """Set size of every document, and the shared n-grams of those that may have a partner.

    Returns (doc_id, n_ngrams, signature, sketch, shared). ``shared`` lists the n-grams found in
    several documents, rarest first, or is null if they are less than ``least_share`` of the
    set. Equal sets have equal signatures; ``sketch`` holds the parity bits of ``shared``. The n-grams are dealt out by hash in packed
    arrays, one row per block of documents and hash range; the answers return to the block.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for k, (ids, sizes, hashes) in enumerate(_blocks(batches, n, alphabet)):
            owner = np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
            ends = np.cumsum(sizes)
            signature = np.zeros((len(ids), 2), np.uint64)
            for j in range(2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(j + 1)))])
                signature[:, j] = total[ends] - total[ends - sizes]
            to = (hashes % np.uint64(ranges)).astype(np.uint16 if ranges < 1 << 16 else np.uint32)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(ranges + 1))
            hashes, owner = hashes[order], owner[order]
            head = [ids.astype(np.int64).tobytes() + sizes.tobytes() + signature.tobytes()] + [None] * (ranges - 1)
            some = np.flatnonzero((np.diff(cuts) > 0) | (np.arange(ranges) == 0))
            for few in np.array_split(some, max(1, len(some) // 256)):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(few, pa.int32()),
                        pa.array(np.full(len(few), part + k), pa.int64()),
                        pa.array([head[r] for r in few], pa.binary()),
                        pa.array([pack_hashes(hashes[cuts[r] : cuts[r + 1]]) for r in few], pa.binary()),
                        pa.array([pack_owners(owner[cuts[r] : cuts[r + 1]]) for r in few], pa.binary()),
                    ],
                    names=["range", "block", "head", "hashes", "owners"],
                )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Keep the n-grams of a hash range that occur more than once, with the logarithm of their frequency."""
        hash_range = int(rows["range"].iloc[0])
        sent = [unpack_hashes(x, hash_range) for x in rows["hashes"]]
        _, inverse, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        levels = np.minimum(8 * np.log2(times), 255).astype(np.uint8)[inverse]
        ends = np.cumsum([len(x) for x in sent])
        out = []
        for h, owners, end in zip(sent, rows["owners"], ends, strict=True):
            level = levels[end - len(h) : end]
            keep = level > 0
            out.append((pack_hashes(h[keep]), pack_owners(unpack_owners(owners)[keep]), level[keep].tobytes()))
        found = pd.DataFrame(out, columns=["hashes", "owners", "levels"])
        for column in ("head", "block", "range"):
            found.insert(0, column, rows[column].to_numpy())
        return found[(found["hashes"].str.len() > 0) | found["head"].notna()]

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        """Bring the answers of one block together per document."""
        head = rows["head"].dropna().iloc[0]
        size = len(head) // 32
        ids, sizes = np.frombuffer(head, np.int64, size), np.frombuffer(head, np.int64, size, 8 * size)
        signature = np.frombuffer(head, np.int64, 2 * size, 16 * size).reshape(size, 2)
        hashes = np.concatenate([unpack_hashes(x, r) for x, r in zip(rows["hashes"], rows["range"], strict=True)]).view(np.int64)
        owners = np.concatenate([unpack_owners(x) for x in rows["owners"]])
        levels = np.frombuffer(b"".join(rows["levels"]), np.uint8)
        found = np.bincount(owners, minlength=size)
        able = (found >= least_share * sizes) & (sizes > 0)
        keep = able[owners]
        hashes, owners, levels = hashes[keep], owners[keep], levels[keep]
        order = np.lexsort((hashes, levels, owners))
        cuts = np.searchsorted(owners[order], np.arange(size + 1))
        hashes = hashes[order]
        shared = [hashes[cuts[d] : cuts[d + 1]] if able[d] else None for d in range(size)]
        sketch = [row if known else None for row, known in zip(parity_sketches(hashes, cuts), able, strict=True)]
        return pd.DataFrame({"doc_id": ids, "n_ngrams": sizes, "signature": list(signature), "sketch": sketch, "shared": shared})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        deal, "range int, block long, head binary, hashes binary, owners binary"
    )
    counted = rows.groupBy("range").applyInPandas(count, "range int, block long, head binary, hashes binary, owners binary, levels binary")
    return counted.groupBy("block").applyInPandas(
        gather, "doc_id long, n_ngrams long, signature array<long>, sketch array<long>, shared array<long>"
    )


def _may_link(one: str, two: str, percent: int) -> Column:
    """Whether two classes, structs of n_ngrams, n_shared and sketch, can still have a link.

    N-grams found in one document alone and differing parity bits count as differences.
    """
    n, m = F.col(f"{one}.n_ngrams"), F.col(f"{two}.n_ngrams")
    s, t = F.col(f"{one}.n_shared"), F.col(f"{two}.n_shared")
    bits = sum((F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{two}.sketch")[k])) for k in range(SKETCH_LONGS)), F.lit(0))
    enough = F.lit(100 + percent) * F.least(n, m, s, t) >= F.lit(percent) * (n + m)
    return enough & (F.lit(100 + percent) * (s + t - bits) >= F.lit(2 * percent) * (n + m))


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose overlaps, counted fragment by fragment, add up to a link."""
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("part").alias("x"), F.col("n_ngrams").alias("n"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("part").alias("y"), F.col("n_ngrams").alias("m"))
    overlap = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b").agg(
        F.sum(F.size(F.array_intersect("x", "y"))).alias("both"), F.first("n").alias("n"), F.first("m").alias("m")
    )
    return overlap.where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.col("n") + F.col("m") - F.col("both"))).select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, n: int = 5, percent: int = 75, fragments: int = 4, alphabet: Alphabet = SPACED_FOLDED
) -> DataFrame:
    """Group documents that are linked by n-gram sets of at least ``percent`` Jaccard similarity.

    Takes (doc_id, text) and returns (doc_id, n_ngrams, component_id), one row per row of
    ``documents``; component_id is the smallest doc_id reachable by links. Null and empty
    texts have no n-grams and no links. Rows with a repeated doc_id are grouped like others.
    """
    sets = ngram_sets(documents, n, percent / 100, alphabet).checkpoint()
    able = sets.where("shared is not null")
    members = (
        able.groupBy("signature", "n_ngrams").agg(F.min_by(F.struct("doc_id", "sketch", "shared"), "doc_id").alias("first"))
        .select("signature", "n_ngrams", "first.*").repartition("doc_id").checkpoint()
    )

    parts = members.select(
        "doc_id", "n_ngrams",
        F.posexplode(F.array(*(F.expr(f"filter(shared, h -> shiftrightunsigned(h, 32) * {fragments} div 4294967296 = {i})") for i in range(fragments)))).alias("fragment", "part"),
    )
    rare = F.expr(f"n_ngrams - cast(ceil(n_ngrams * {percent} / 100) as bigint) + 1 - (n_ngrams - size(shared))")
    keys = members.select("doc_id", "n_ngrams", F.size("shared").alias("n_shared"), F.posexplode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), rare).cast("int"))).alias("at", "gram"))
    # A link takes more of the smaller set than of the larger, so the smaller one needs only the rarest of these.
    keys = keys.withColumn("small", F.expr(f"at - n_shared <= -ceil(n_ngrams * {2 * percent} / {100 + percent})")).drop("at", "n_ngrams", "n_shared")
    about = members.select("doc_id", F.struct("n_ngrams", F.size("shared").alias("n_shared"), "sketch").alias("about"))

    groups = members.select("doc_id", F.col("doc_id").alias("component"))
    for turn in range(HUB_PASSES):
        # First a few hubs for a whole group, then others for each n-gram, which only classes still apart meet.
        draw = [F.col("gram"), F.lit(turn)] if turn else []
        labelled = keys.join(groups, "doc_id")
        hubs = labelled.groupBy("gram").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            *(F.min(F.struct(F.xxhash64("doc_id", *draw, F.lit(j)), "doc_id", "component")).alias(f"h{j}") for j in range(HUBS)),
        ).where("low < high").select("gram", F.explode(F.array(*(f"h{j}" for j in range(HUBS)))).alias("hub"))
        pairs = (
            labelled.join(hubs, "gram").where(F.col("component") != F.col("hub.component"))
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
            .join(about.toDF("a", "x"), "a").join(about.toDF("b", "y"), "b").where(_may_link("x", "y", percent)).select("a", "b")
        )
        # The groups found so far are links to their smallest member, so earlier links need not be kept.
        groups = connected_components(groups.toDF("a", "b").union(_linked(pairs, parts, percent))).toDF("doc_id", "component").checkpoint()

    labelled = keys.join(groups, "doc_id")
    mixed = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = labelled.join(mixed.select("gram"), "gram").select("gram", "doc_id", "component", "small").join(about, "doc_id").checkpoint()
    one = apart.where("small").select("gram", F.col("doc_id").alias("a"), F.col("component").alias("c"), F.col("about").alias("x"))
    two = apart.select("gram", F.col("doc_id").alias("b"), F.col("component").alias("d"), F.col("about").alias("y"))
    smaller = F.struct("x.n_ngrams", "a") < F.struct("y.n_ngrams", "b")
    pairs = one.join(two, "gram").where(smaller & (F.col("c") != F.col("d")) & _may_link("x", "y", percent)).select("a", "b").distinct()
    groups = connected_components(groups.toDF("a", "b").union(_linked(pairs, parts, percent))).toDF("doc_id", "component")

    named = members.select("doc_id", "signature", "n_ngrams").join(groups, "doc_id").select("signature", "n_ngrams", F.col("component").alias("component_id")).checkpoint()
    alone = sets.where("shared is null").select("doc_id", "n_ngrams", F.col("doc_id").alias("component_id"))
    return able.select("doc_id", "n_ngrams", "signature").join(named, ["signature", "n_ngrams"]).select("doc_id", "n_ngrams", "component_id").union(alone)
