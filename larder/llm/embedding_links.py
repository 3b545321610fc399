"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Two unit vectors of high cosine lie close together on every line they are projected on. Each
line is sorted, and a window centred on a query catches the vectors near it. A pair that
falls into enough windows is verified by its exact cosine. How many are enough follows from
the recall asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components

PROJECTIONS = 16
#: Half a window's width in standard deviations of a just similar pair's distance on a line.
REACH = 2.0
#: Share of just similar pairs that may miss the count.
MISSED = 1e-5
TILE_ROWS = 2048


def least_collisions(projections: int = PROJECTIONS, reach: float = REACH, missed: float = MISSED) -> int:
    """The largest count that a just similar pair fails with probability ``missed`` at most."""
    hit = math.erf(reach / math.sqrt(2))
    below, count = 0.0, 0
    while True:
        below += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if below > missed:
            return count
        count += 1


def directions(dimensions: int, count: int = PROJECTIONS) -> np.ndarray:
    """Random unit directions, orthogonal to each other as far as the dimensions allow."""
    random = np.random.default_rng(7)
    blocks = [np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.concatenate(blocks, axis=1)[:, :count]


def candidates(queries: np.ndarray, base: np.ndarray, width: float) -> np.ndarray:
    """Pairs (query, base row) that share enough windows."""
    lines = directions(queries.shape[1])
    counts = np.zeros((len(queries), len(base)), np.int8)
    for line in lines.T:
        at, points = base @ line, queries @ line
        order = np.argsort(at)
        first, last = np.searchsorted(at[order], points - width), np.searchsorted(at[order], points + width, "right")
        rank = np.empty(len(at), np.int32)
        rank[order] = np.arange(len(at))
        counts += (rank >= first[:, None].astype(np.int32)) & (rank < last[:, None].astype(np.int32))
    return np.argwhere(counts >= least_collisions())


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``least_cosine`` or more.

    Takes (vec_id, embedding, label) and returns (vec_id, n_links, component_id), one row per
    row. Vectors without a label, of length zero, or with null, infinite or missing components
    link with nothing. Equal vectors are compared once and counted as often as they occur. A
    large label is cut into tiles, each compared with every other in a task of its own, and a
    task returns counts and one link per vector to its group, never all pairs.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    norm = F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")
    sound = F.expr("label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))")
    able = F.coalesce(sound & (norm > 0), F.lit(False))
    usable = rows.where(able)
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    tiles = classes.groupBy("label", F.size("embedding").alias("size")).agg(F.ceil(F.count("*") / F.lit(TILE_ROWS)).cast("int").alias("tiles"))
    mine = F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int")
    dealt = (
        classes.withColumn("size", F.size("embedding")).join(tiles, ["label", "size"]).withColumn("tile", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "size", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "first", "copies", "embedding")
    )

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(tile["embedding"].to_numpy())
        points /= np.abs(points).max(1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        a, b = int(tile["a"].iloc[0]), int(tile["b"].iloc[0])
        left, right = np.flatnonzero(tile["tile"] == a), np.flatnonzero(tile["tile"] == b)
        width = REACH * math.sqrt((2 - 2 * least_cosine) / points.shape[1])
        ids, copies = tile["first"].to_numpy(), tile["copies"].to_numpy()
        links, pairs_found = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        for start in range(0, len(left), 512):
            some = left[start : start + 512]
            pairs = candidates(points[some], points[right], width)
            p, q = some[pairs[:, 0]], right[pairs[:, 1]]
            close = np.concatenate([np.einsum("ij,ij->i", points[p[i : i + 65536]], points[q[i : i + 65536]]) for i in range(0, len(p), 65536)] or [np.zeros(0)]) >= least_cosine
            keep = close & (p != q)
            p, q = p[keep], q[keep]
            np.add.at(links, p, copies[q])
            if a != b:
                np.add.at(links, q, copies[p])
            pairs_found.append(np.stack([p, q]))
        p, q = np.concatenate(pairs_found, axis=1)
        group, before = ids.copy(), None
        while before is None or (group != before).any():  # the smallest id reachable inside this tile
            before = group.copy()
            np.minimum.at(group, p, before[q])
            np.minimum.at(group, q, before[p])
        found = links > 0
        return pd.DataFrame({"first": ids[found], "links": links[found], "root": group[found]})

    linked = dealt.groupBy("label", "size", "a", "b").applyInPandas(compare, "first long, links long, root long").checkpoint()
    groups = connected_components(linked, "first", "root").withColumnRenamed("node", "first")
    totals = linked.groupBy("first").agg(F.sum("links").alias("links"))
    known = (
        classes.join(totals, "first", "left").join(groups, "first", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
        .checkpoint()
    )
    alone = rows.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
