"""Near-duplicate embeddings by comparing vectors within the cells of a spherical k-means.

Centroids are fitted to a bounded sample; every vector then has a home cell, that of its nearest
centroid, and also visits cells whose boundary is so near that a linked vector may live there. Each
home vector is compared with all vectors of its cell as blocked matrix products, so its links are
counted once and completely. A cell of any size is cut into pairs of blocks that separate tasks
compare, and a block only returns counts and the smallest id that each vector is connected to.

A linked vector beyond a boundary is missed only if it is farther from it than ``reach`` standard
deviations of a step in a random direction; a large ``reach`` makes the search exact.

Vectors that are null, zero, hold null or non-finite components, or have another length than most
are linked with nothing. Rows that repeat an id are never linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.components import connected_components

SAMPLE = 20_000  # vectors that the centroids are fitted to
CELL_SIZE = 2_000  # vectors for which there is one centroid, up to MOST_CELLS
MOST_CELLS = 1_024
BLOCK = 2_048  # vectors on each side of a matrix product


def unit_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a list column, and these vectors scaled to length one."""
    usable, rows = [], []
    for i, value in enumerate(column):
        if value.is_valid and len(value) == length and value.values.null_count == 0:
            usable.append(i)
            rows.append(value.values.to_numpy(zero_copy_only=False))
    vectors = np.array(rows, float).reshape(-1, length)
    with np.errstate(all="ignore"):
        # scaling by the largest component first keeps the norm of any finite vector finite
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    fine = np.isfinite(vectors).all(axis=1)
    return np.array(usable, np.int64)[fine], vectors[fine]


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids; an empty cell keeps its last centroid."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def linked_in_block(ids: np.ndarray, homes: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
                    least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each home vector's number of links, and the smallest id connected to each home and other vector."""
    linked = homes @ others.T >= least
    linked &= ids[:, None] != other_ids
    top = np.iinfo(np.int64).max
    low, other_low = ids.copy(), other_ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, other_low, top).min(axis=1, initial=top))
        other_new = np.minimum(other_low, np.where(linked, new[:, None], top).min(axis=0, initial=top))
        if (new == low).all() and (other_new == other_low).all():
            return linked.sum(axis=1), low, other_low
        low, other_low = new, other_new


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.95,
                    reach: float = 4.0) -> DataFrame:
    """Per row its id, ``n_links`` (other vectors with a cosine of at least ``least``) and ``component_id``."""
    data = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    sample = data.where("size(embedding) > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    lengths = [len(v) for v in sample["embedding"]]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n)) if lengths else 1
    _, sampled = unit_vectors(sample["embedding"].combine_chunks(), length)
    if not len(sampled):
        return data.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centroids = spherical_kmeans(sampled, min(MOST_CELLS, -(-data.count() // CELL_SIZE)))
    apart = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    step = min(1.0, reach / np.sqrt(length)) * np.sqrt(2 - 2 * least)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = unit_vectors(batch.column("embedding"), length)
            nearness = units @ centroids.T
            home = nearness.argmax(axis=1)
            # distance to the boundary between the home cell and each other cell
            gap = nearness.max(axis=1, initial=-1)[:, None] - nearness
            row, cell = np.nonzero(gap <= step * apart[home])
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[usable]
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(ids[row], pa.int64()), "cell": pa.array(cell, pa.int32()),
                "home": pa.array(home[row] == cell, pa.bool_()),
                "unit": pa.array([units[r].tobytes() for r in row], pa.binary())})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        home = group["left"].to_numpy(bool)
        ids = group["vec_id"].to_numpy()
        units = np.frombuffer(b"".join(group["unit"]), float).reshape(-1, length)
        n, low, other_low = linked_in_block(ids[home], units[home], ids[~home], units[~home], least)
        return pd.DataFrame({"vec_id": np.concatenate([ids[home], ids[~home]]),
                             "n_links": np.concatenate([n, np.zeros(len(other_low), np.int64)]),
                             "low": np.concatenate([low, other_low])})

    placed = data.where("vec_id is not null").mapInArrow(
        assign, "vec_id bigint, cell int, home boolean, unit binary")
    # a row for each cell: how many blocks its home vectors, and all its vectors, are cut into
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("home_blocks"), F.ceil(F.count("*") / BLOCK).alias("all_blocks")).where("home_blocks > 0")
    rows = placed.join(F.broadcast(blocks), "cell").withColumn("place", F.xxhash64("vec_id"))
    left = rows.where("home").select(
        "cell", F.expr("pmod(place, home_blocks)").alias("i"), F.explode(F.expr("sequence(0L, all_blocks - 1)")).alias("j"),
        "vec_id", "unit", F.lit(True).alias("left"))
    right = rows.select(
        "cell", F.explode(F.expr("sequence(0L, home_blocks - 1)")).alias("i"), F.expr("pmod(place, all_blocks)").alias("j"),
        "vec_id", "unit", F.lit(False).alias("left"))
    found = left.union(right).groupBy("cell", "i", "j").applyInPandas(
        compare, "vec_id bigint, n_links bigint, low bigint").where("n_links > 0 or low <> vec_id").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return (data.select("vec_id").join(counts, "vec_id", "left")
            .join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95, its class, and whether it represents the class."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return near_duplicates(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
