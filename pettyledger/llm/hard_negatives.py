"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of vectors whose components are rounded down to multiples of 1/256, so they
are whole numbers and exact. Each vector is cut into segments, and each segment's mean and deviation
are stored. The product of two means, times the segment's length, plus or minus the product of both
deviations, bounds that segment's part of the score, and the sums over all segments bound the score. A
first pass takes few, long segments, the next more and shorter ones; only rows whose bounds still
allow them into the result are scored exactly. The anchors are searched against all rows, block by
block, so a task holds two blocks of vectors at most and only each block's best rows are shuffled.

Rows take no part if their id, label or vector is null, if a component is null or not finite, if the
vector is empty or has another length than most, or if a component is so large (about 2**19) that
a score might not fit a long. Of rows that repeat an id only the smallest, by label and vector, takes
part. Equal scores rank by the smaller id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pettyledger.session import ensure_checkpoint_dir

STEPS = 256  # of a component between two whole numbers
LARGEST = 1 << 27  # component, in steps
SEGMENTS = (4, 16)  # of a vector in the first and second pass
BLOCK = 8_192  # anchors, and rows that they are compared with, in one task
AT_ONCE = 64  # anchors compared with a block of rows at a time


def segment_edges(length: int, segments: int) -> np.ndarray:
    """Where the segments of a vector begin, all but the last being of equal length."""
    return np.arange(0, length, -(-length // segments))


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean, times the root of its length, and its deviation: the norm of what differs from the mean."""
    edges = segment_edges(vectors.shape[1], segments)
    lengths = np.diff(edges, append=vectors.shape[1])
    means = np.add.reduceat(vectors, edges, axis=1) / lengths
    rest = vectors - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, edges, axis=1))


def best_in_range(queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                  stored: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best allowed rows of each query with a score from low to high: query, row and score.

    ``stored`` has for each pass the queries' and the rows' means and deviations. Equal scores keep
    the rows' order.
    """
    left = np.arange(len(rows))
    low, high = low[:, None], high[:, None]
    for means, deviations, row_means, row_deviations in stored:
        if len(left) <= k:
            break
        middle, spread = means @ row_means[left].T, deviations @ row_deviations[left].T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # more than rounding can lose
        certain = np.where(allowed & (middle - spread >= low) & (middle + spread <= high), middle - spread, -np.inf)
        least = np.maximum(low, np.partition(certain, -k, axis=1)[:, -k, None])
        allowed = allowed & (middle + spread >= least) & (middle - spread <= high)
        useful = allowed.any(axis=0)
        left, allowed = left[useful], allowed[:, useful]
    exact = float if queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) < 2**53 else np.int64
    scores = queries.astype(exact) @ rows[left].T.astype(exact)
    lowest = -np.inf if exact is float else np.iinfo(np.int64).min
    scores = np.where(allowed & (scores >= low) & (scores <= high), scores, lowest)
    found = []
    for _ in range(min(k, len(left))):
        best = scores.argmax(axis=1)  # the first of equal ones
        values = scores[np.arange(len(scores)), best]
        some = np.flatnonzero(values > lowest)
        found.append((some, left[best[some]], values[some].astype(np.int64)))
        scores[some, best[some]] = lowest
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def stored_vectors(vectors: DataFrame, vec_id: str, label: str, embedding: str) -> DataFrame:
    """The usable vectors (vec_id, label, vector) in whole steps, with the summaries of their segments."""
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                            F.col(embedding).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST // STEPS)))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 1
    usable = usable.where(F.size("vector") == length).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(STEPS * batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            summed = np.concatenate([part for segments in SEGMENTS for part in summaries(steps, segments)], axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "vector": pa.array([v.tobytes() for v in steps.astype("<i4")], pa.binary()),
                "summary": pa.array([s.tobytes() for s in summed], pa.binary())})

    return usable.select("vec_id", "row.label", "row.vector").mapInArrow(
        store, "vec_id bigint, label string, vector binary, summary binary")


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Labels, vectors and, for each pass, means and deviations."""
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), "<i4").reshape(len(table), -1).astype(np.int64)
    summed = np.frombuffer(b"".join(table["summary"].to_pylist()), float).reshape(len(table), -1)
    widths = [len(segment_edges(vectors.shape[1], segments)) for segments in SEGMENTS for _ in range(2)]
    parts = np.split(summed, np.cumsum(widths)[:-1], axis=1)
    return np.array(table["label"].to_pylist(), object), vectors, list(zip(parts[::2], parts[1::2], strict=True))


def _search(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, k: int, same_label: bool) -> DataFrame:
    """For each anchor row the k best rows of its label, or of all others, with a score from low to high.

    Anchor rows have an ``ask`` number that names them in the result (ask, vec_id, score).
    """
    blocks, row_blocks = -(-n_anchors // BLOCK), -(-n_rows // BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        asked = table.filter(table["ask"].is_valid()).sort_by([("label", "ascending"), ("ask", "ascending")])
        others = table.filter(table["ask"].is_null()).sort_by("vec_id")
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(others):
            labels, vectors, stored = _arrays(asked)
            other_labels, other_vectors, other_stored = _arrays(others)
            own, ids, asks = (t.to_numpy() for t in (asked["vec_id"], others["vec_id"], asked["ask"]))
            low, high = asked["low"].to_numpy(), asked["high"].to_numpy()
            for start in range(0, len(asked), AT_ONCE):
                part = slice(start, start + AT_ONCE)
                allowed = ((labels[part, None] == other_labels) == same_label) & (own[part, None] != ids)
                query, row, score = best_in_range(
                    vectors[part], other_vectors, allowed, low[part], high[part], k,
                    [(m[part], d[part], rm, rd) for (m, d), (rm, rd) in zip(stored, other_stored, strict=True)])
                found.append((asks[part][query], ids[row], score))
        return pa.table(dict(zip(("ask", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    def block(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(n, 1))).cast("int")

    left = anchors.select("ask", "vec_id", "label", "vector", "summary", "low", "high", block("ask", blocks).alias("i"),
                          copies(row_blocks).alias("j"))
    none = F.lit(None).cast("long")
    right = rows.select(none.alias("ask"), "vec_id", "label", "vector", "summary", none.alias("low"), none.alias("high"),
                        copies(blocks).alias("i"), block("vec_id", row_blocks).alias("j"))
    best = left.union(right).groupBy("i", "j").applyInArrow(compare, "ask bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), vec_id: str = "vec_id", label: str = "label",
                   embedding: str = "embedding") -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives, its best rows of the same label.

    ``is_anchor`` is a condition on ``vec_id``. A negative's score lies between the two percentages of the
    positive's. Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = stored_vectors(vectors, vec_id, label, embedding).checkpoint()
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    any_score = [F.lit(-2**63).alias("low"), F.lit(2**63 - 1).alias("high")]
    near = _search(anchors.select("*", F.col("vec_id").alias("ask"), *any_score), rows, n_anchors, n_rows, positives, True)
    near = near.select(F.col("ask").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    # one question for each anchor and positive, under a number of its own
    numbered = near.withColumn("ask", F.monotonically_increasing_id()).checkpoint()
    score = F.col("positive_score").cast("decimal(38,0)")
    asked = numbered.join(anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "ask", F.col("anchor_id").alias("vec_id"), "label", "vector", "summary",
        F.ceil(score * percent[0] / 100).cast("long").alias("low"), F.floor(score * percent[1] / 100).cast("long").alias("high"))
    found = _search(asked, rows, n_anchors * positives, n_rows, negatives, False)
    return found.join(numbered, "ask").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
