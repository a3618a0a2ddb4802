"""Near-duplicate documents through an LSH forest of MinHash signatures.

A document's set holds its distinct runs of five words. Each tree of the forest is the list of all
signatures in sorted order, every tree by its own MinHash functions. Documents that share much of
their sets share long prefixes and stand next to each other, so a document's candidates are its
neighbours in each order: in a sparse region they share only the least prefix, in a dense one a
deeper one. No bucket is ever formed, so a large group of near copies costs as much per document
as any other region. Neighbours whose signatures agree too little are no candidates. The others are
compared by two bytes of each hash, which can only make sets look more alike, and those left are
confirmed on the full sets.

The forest joins most of every group cheaply but can miss links, above all among many pages of one
template. An exact search completes it: two sets that overlap enough share one of their rarest runs,
so documents still apart are joined on these.

Documents with equal sets are one class from the start. A document with fewer than five words has
its whole word sequence as its only element; one without words is linked with nothing. Words are
compared after lower-casing A-Z. A row without an id gets the class of documents with the same set, if
there are any, and links nothing. Other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.batches import slices_by_size, small_batches, with_arrow_columns
from pettyledger.llm.components import connected_components
from pettyledger.llm.words import mixed, run_hashes, word_hashes
from pettyledger.session import ensure_checkpoint_dir

WORDS_IN_RUN = 5
TREES = 12
DEPTH = 8  # MinHash values of a signature in each tree
LEAST_SHARED = 3  # values that neighbours must share to be candidates
NEIGHBOURS = 12  # that follow each document in each order
FIRST_TREES = 3  # whose next neighbours are compared before all others
SLOTS = 1 << 20  # ranges of hashes whose runs are counted together, to tell common runs from rare ones
SLOTS_IN_BLOCK = 1 << 12  # whose counts are stored and added as one value
BROADCAST_PAIRS = 500_000  # candidates up to which their ids are sent to every executor (about 20 MB)
AT_ONCE = 400_000  # bytes of text whose sets a task holds
MULTIPLIERS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str | None], words_in_run: int = WORDS_IN_RUN) -> list[np.ndarray]:
    """Each text's sorted set of hashed word runs."""
    hashes, begins, _, _ = word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts])
    runs = run_hashes(hashes, words_in_run)
    sets = []
    for start, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if end - start >= words_in_run:
            sets.append(np.unique(runs[start:end - words_in_run + 1]))
        else:
            sets.append(run_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def signature(elements: np.ndarray) -> bytes:
    """The MinHash values of all trees, as big-endian 32-bit numbers, which sort as their bytes do."""
    if len(elements) * len(MULTIPLIERS) < 500_000:
        lowest = (elements * MULTIPLIERS[:, None]).min(axis=1)
    else:
        lowest = np.array([(elements * m).min() for m in MULTIPLIERS])
    return (lowest >> np.uint64(32)).astype(">u4").tobytes()


def sketch(signed: bytes) -> bytes:
    """One bit of each of a signature's values."""
    return np.packbits(np.frombuffer(signed, ">u4").astype(np.uint32) & 1).tobytes()


def least_agreeing_bits(percent: int) -> float:
    """Bits that the sketches of two sets with the wanted overlap share in all but one of some thousand cases."""
    n, share = TREES * DEPTH, (1 + percent / 100) / 2  # unequal values share half of their bits
    return n * share - 3.5 * (n * share * (1 - share)) ** 0.5


def signatures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the size and digest of each text's set, its signature, and the signature's sketch."""

    def compute(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch.to_pylist())
        digests = [s.sum().tobytes() + mixed(s).sum().tobytes() if len(s) else None for s in sets]
        signed = [signature(s) if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()),
                pa.array([s and sketch(s) for s in signed], pa.binary())]

    return with_arrow_columns(documents, text, "n_shingles bigint, set_digest binary, signature binary, sketch binary", compute,
                              keep_input=False, at_once=AT_ONCE)


def _near_in_order(batches: Iterator[pa.RecordBatch], reach: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``reach`` apart in sorted order that share a tree and a long enough prefix.

    Left out are pairs of one component, those whose sets' sizes rule out the wanted overlap, and those
    whose sketches make it unlikely.
    """
    names, least = ("doc_id", "component", "n_shingles"), least_agreeing_bits(percent)
    columns, keys = [np.zeros(0, np.int64)] * len(names), np.zeros((0, 1 + LEAST_SHARED), ">u4")
    sketches = np.zeros((0, TREES * DEPTH // 8), np.uint8)
    for batch in batches:
        new = np.frombuffer(b"".join(batch.column("place").to_pylist()), ">u4").reshape(-1, 1 + DEPTH)
        keys = np.concatenate([keys[-reach:], new[:, :1 + LEAST_SHARED]])
        bits = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TREES * DEPTH // 8)
        sketches = np.concatenate([sketches[-reach:], bits])
        columns = [np.concatenate([old[-reach:], batch.column(name).to_numpy()])
                   for old, name in zip(columns, names, strict=True)]
        ids, components, sizes = columns
        first, second = [], []
        for apart in range(1, reach + 1):
            one, other = sizes[apart:], sizes[:-apart]
            near = np.flatnonzero((keys[apart:] == keys[:-apart]).all(axis=1) & (components[apart:] != components[:-apart])
                                  & (100 * np.minimum(one, other) >= percent * np.maximum(one, other)))
            differing = np.bitwise_count(sketches[near] ^ sketches[near + apart]).sum(axis=1)
            near = near[TREES * DEPTH - differing >= least]
            first.append(near)
            second.append(near + apart)
        first, second = np.concatenate(first), np.concatenate(second)
        low, high = np.where(ids[first] < ids[second], (first, second), (second, first))
        yield pa.RecordBatch.from_pydict({"a": ids[low], "b": ids[high], "of_a": components[low], "of_b": components[high]})


def candidate_pairs(signed: DataFrame, trees: int, reach: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ids that are neighbours in one of the first ``trees`` orders but of two components (of_a, of_b)."""
    places = [F.concat(F.lit(t.to_bytes(4, "big")), F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH))
              for t in range(trees)]
    rows = signed.select("doc_id", "component", "n_shingles", "sketch", F.explode(F.array(*places)).alias("place"))
    ordered = rows.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(lambda batches: _near_in_order(batches, reach, percent),
                              "a bigint, b bigint, of_a bigint, of_b bigint").distinct()


def block_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How many runs all documents' sets hold in each range of hashes, ``SLOTS_IN_BLOCK`` ranges to a row.

    A row for each range would fill the memory of every task with a table of up to ``SLOTS`` rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, np.int32)
        for batch in batches:
            for rows in slices_by_size(batch, "text", AT_ONCE):
                np.add.at(held, slots_of(np.concatenate(shingle_sets(rows.column("text").to_pylist()))), 1)
        blocks = held.reshape(-1, SLOTS_IN_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "held": [block.tobytes() for block in blocks]})

    def add(counts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(held, np.int32).astype(np.int64) for held in counts.column("held").to_pylist())
        return pa.table({"block": counts.column("block")[:1], "held": [total.tobytes()]})

    columns = "block bigint, held binary"
    return documents.select(F.col(text).alias("text")).mapInArrow(count, columns).groupBy("block").applyInArrow(add, columns)


def run_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs all documents' sets hold in each of ``SLOTS`` equal ranges of hashes."""
    held = np.zeros((SLOTS // SLOTS_IN_BLOCK, SLOTS_IN_BLOCK), np.int64)
    for row in block_counts(documents, text).collect():
        held[row.block] = np.frombuffer(row.held, np.int64)
    return held.ravel()


def slots_of(elements: np.ndarray) -> np.ndarray:
    """The range of hashes that each element lies in."""
    return (elements >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)


def rarest_runs(documents: DataFrame, counts: np.ndarray, percent: int, text: str = "text") -> DataFrame:
    """Per document (doc_id) the ``rarest`` runs of its set, as numbers that are the smaller the rarer a run is.

    They are so many that any set with the wanted overlap holds one of them. This needs only that all
    documents order their runs alike; how well the order tells rare runs just saves work.
    """
    ranks = np.empty(SLOTS, np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(-SLOTS // 2, SLOTS // 2)
    bits = 65 - SLOTS.bit_length()  # that tell the hashes of one range apart

    def rarest(elements: np.ndarray) -> np.ndarray:
        within = (elements & np.uint64((1 << bits) - 1)).astype(np.int64)
        return np.sort((ranks[slots_of(elements)].astype(np.int64) << bits) + within)[
            :len(elements) + 1 + -percent * len(elements) // 100]

    def compute(batch: pa.Array) -> list[pa.Array]:
        return [pa.array([rarest(s) if len(s) else None for s in shingle_sets(batch.to_pylist())], pa.list_(pa.int64()))]

    return with_arrow_columns(documents.select("doc_id", text), text, "rarest array<bigint>", compute, keep_input=False, at_once=AT_ONCE)


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets that share ``overlap`` elements and have ``sizes`` together can be linked."""
    return (100 + percent) * overlap >= percent * sizes


def comparable_runs(signed: DataFrame, rarest: DataFrame, percent: int) -> DataFrame:
    """The documents' rarest runs that may be the first they share with a linked set of another component.

    Of two linked sets let a be the one whose rarest runs end first. Those of them that b holds are among
    b's rarest too. So a run that no other component counts among its rarest can't be shared, and neither
    set shares a run rarer than the first they have in common. What is left bounds the overlap, as
    ``most_as_a`` and ``most_as_b``. Pages of one template that differ by too much each have many runs of
    their own, and so are never compared.
    """
    held = signed.select("doc_id", "component", "n_shingles").join(rarest, "doc_id").select(
        "doc_id", "component", "n_shingles", (F.col("n_shingles") - F.size("rarest")).alias("rest"),
        F.element_at("rarest", -1).alias("last"), "rarest").checkpoint()
    placed = held.select("doc_id", "component", "n_shingles", F.posexplode("rarest").alias("at", "run"))
    linking = placed.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min("n_shingles").alias("least")).where("low < high").drop("high")
    # each document's linking runs, the last first, so that a run's place tells how many come after it
    shared = placed.select("run", "doc_id", "at").join(linking, "run").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("at", "run", "low", "least")), asc=False).alias("shared"))
    return held.drop("rarest").join(shared, "doc_id").select(
        "doc_id", "component", "n_shingles", "rest", "last", F.posexplode("shared").alias("after", "its")).select(
        "its.run", "doc_id", "component", "n_shingles", "last", (F.col("component") == F.col("its.low")).alias("lowest"),
        (F.col("rest") + 1 + F.col("after")).alias("most_as_a"), (F.col("n_shingles") - F.col("its.at")).alias("most_as_b"),
        (F.col("n_shingles") + F.col("its.least")).alias("least_sizes")).where(
        _enough(F.greatest("most_as_a", "most_as_b"), F.col("least_sizes"), percent))


def pairs_with_rare_runs(signed: DataFrame, rarest: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of two components (of_a, of_b) that may overlap enough, by the first rare run they share."""
    rows = comparable_runs(signed, rarest, percent).checkpoint()
    # a run's lowest component, often by far its largest, is not compared with itself
    one = rows.where(_enough(F.col("most_as_a"), F.col("least_sizes"), percent)).withColumn("lowest", F.explode(
        F.when(F.col("lowest"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))))
    other = rows.where(_enough(F.col("most_as_b"), F.col("least_sizes"), percent))
    one, other = (side.select("run", "lowest", F.col("doc_id").alias(name), F.col("component").alias(f"of_{name}"),
                              F.col("n_shingles").alias(f"size_{name}"), F.col("last").alias(f"last_{name}"),
                              F.col(f"most_as_{name}").alias(f"most_{name}")) for side, name in ((one, "a"), (other, "b")))
    return one.join(other, ["run", "lowest"]).where(
        (F.col("of_a") != F.col("of_b")) & (F.struct("last_a", "a") < F.struct("last_b", "b"))
        & _enough(F.least("most_a", "most_b"), F.col("size_a") + F.col("size_b"), percent)).select("a", "b", "of_a", "of_b").distinct()


def _short_hashes(documents: DataFrame, text: str) -> DataFrame:
    """The documents with two bytes of each element of their sets instead of the text."""

    def compute(batch: pa.Array) -> list[pa.Array]:
        return [pa.array([(s >> np.uint64(48)).astype("<u2").tobytes() for s in shingle_sets(batch.to_pylist())], pa.binary())]

    return with_arrow_columns(documents, text, "hashes binary", compute, keep_input=False, at_once=AT_ONCE)


def _most_shared(one: bytes, other: bytes) -> tuple[int, int, int]:
    """Two sets' sizes and the most elements that they can share, by short hashes."""
    sides = [np.frombuffer(side, "<u2") for side in (one, other)]
    held = np.zeros((2, 1 << 16), bool)
    for row, side in zip(held, sides, strict=True):
        row[side] = True
    return len(sides[0]), len(sides[1]), int(min(held[1][sides[0]].sum(), held[0][sides[1]].sum()))


def _kept_pairs(pairs: DataFrame, documents: DataFrame, percent: int, value: str, prepare: Callable[[DataFrame], DataFrame],
                compare: Callable[[list, list], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """The pairs whose overlap, as ``compare`` finds it for two lists of values, is enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, "left_value", AT_ONCE):
                sizes = compare(rows.column("left_value").to_pylist(), rows.column("right_value").to_pylist())
                yield rows.select(names).filter(pa.array([
                    100 * common >= percent * (one + other - common) for one, other, common in sizes], pa.bool_()))

    names = pairs.columns
    pairs = pairs.checkpoint()
    if pairs.count() <= BROADCAST_PAIRS:  # so that only their values are moved
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        documents = documents.join(F.broadcast(wanted), "doc_id", "left_semi")
    values = prepare(documents)
    left = values.select(F.col("doc_id").alias("a"), F.col(value).alias("left_value"))
    right = values.select(F.col("doc_id").alias("b"), F.col(value).alias("right_value"))
    return pairs.join(left, "a").join(right, "b").select(*names, "left_value", "right_value").mapInArrow(keep, pairs.schema)


def confirmed_pairs(pairs: DataFrame, documents: DataFrame, percent: int, text: str = "text") -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent`` of their union."""

    def compare(lefts: list[str | None], rights: list[str | None]) -> Iterator[tuple[int, int, int]]:
        for one, other in zip(shingle_sets(lefts), shingle_sets(rights), strict=True):
            yield len(one), len(other), len(one) + len(other) - len(np.union1d(one, other))

    documents = documents.select("doc_id", text)
    likely = _kept_pairs(pairs, documents, percent, "hashes", lambda rows: _short_hashes(rows, text), lambda *sides: map(_most_shared, *sides))
    # texts are moved rather than whole hashes, which take more room and can't be compressed
    return _kept_pairs(likely, documents, percent, text, lambda rows: rows, compare)


def near_duplicates(documents: DataFrame, percent: int = 80, text: str = "text") -> DataFrame:
    """Per document (doc_id) its set's size ``n_shingles`` and ``component_id``, the smallest id linked to it.

    Documents are linked if their sets overlap by at least ``percent`` of their union. Each class of
    equal sets is compared once. A first round confirms only next neighbours in a few trees, which
    joins most of every large group; the second takes all neighbours in all trees that are still apart,
    and the last all other documents that share rare runs.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    with small_batches(documents.sparkSession):
        signed = signatures(documents.select("doc_id", text), text).checkpoint()
        counts = run_counts(documents, text)
    classes = signed.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    members = signed.select("doc_id", "n_shingles", "set_digest").join(classes, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "signature", "sketch", F.col("doc_id").alias("component"))
    rarest = rarest_runs(documents, counts, percent, text)
    for candidates in (lambda rows: candidate_pairs(rows, FIRST_TREES, 1, percent),
                       lambda rows: candidate_pairs(rows, TREES, NEIGHBOURS, percent),
                       lambda rows: pairs_with_rare_runs(rows, rarest, percent)):
        with small_batches(documents.sparkSession):
            links = confirmed_pairs(candidates(firsts), documents, percent, text).checkpoint()
        joined = connected_components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).select(
            F.col("node").alias("component"), F.col("component").alias("lower"))
        firsts = firsts.join(joined, "component", "left").select(
            "doc_id", "n_shingles", "signature", "sketch", F.coalesce("lower", "component").alias("component"))
    return members.join(firsts.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its set's size, its class at an overlap of 85 percent, and whether it is kept."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(documents, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
