"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pettyledger.session import ensure_checkpoint_dir


def smallest_members(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different nodes of some links, and for each the smallest node that these links reach from it."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _joined_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links to the smallest node that they reach."""
    for batch in batches:
        nodes, low = smallest_members(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b")))
        moved = nodes != low
        yield pa.RecordBatch.from_pydict({"a": nodes[moved], "b": low[moved]})


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b: long) with ``component``, the smallest node reachable from each.

    Alternates between joining every node's larger neighbours, and its smaller ones, to its smallest
    one until nothing changes, which takes a number of rounds that grows with the logarithm of the
    number of nodes. A node with many links is only ever aggregated and joined, both of which split
    it over tasks. Null and self links are ignored; repeated links change nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.mapInArrow(_joined_locally, "a bigint, b bigint").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct().checkpoint())
