"""Remove passages that an earlier document already has, word for word.

A passage is any run of at least 13 words that also occurs in a document with a smaller id. Every
text is cut into non-overlapping blocks of seven words, the anchors: whatever shares 13 words with
a text holds one of its blocks whole. All rolling windows of seven words probe the blocks of smaller
documents. Around each hit, the windows of 13 words are then compared by their full hashes, which
extends the hit to the whole repeated passage, and all words under a repeated window are removed.

Hashes travel packed, in one row for each group of texts and part of the hash space. A row names only
the documents that have hashes in it, so a word never costs more than some 17 bytes of shuffle, and
about seven while parts are few. The number of parts grows with the input, so a part stays small.

Windows are judged on the input, not on what is left of it. Null and empty texts have no words. Rows
that repeat an id don't remove each other's words; those with a null id come after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.batches import slices_by_size
from pettyledger.llm.words import run_hashes, word_hashes

WINDOW = 13  # words in the shortest passage that is removed
BLOCK = (WINDOW + 1) // 2  # the longest block that every such passage holds whole
BYTES_IN_PART = 16 << 20  # of text for which there is one part of the hash space
PACKED = "part int, doc_ids binary, counts binary, hashes binary, blocks binary"


def valid_runs(begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all runs within one text: first word, text, and distance from the text's first word."""
    counts = np.maximum(np.diff(begins) - length + 1, 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    return begins[:-1][doc] + offset, doc, offset


def packed_parts(parts: int, doc_ids: np.ndarray, doc: np.ndarray, hashes: np.ndarray, kind: str,
                 block: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the hash space, with the texts' hashes that fall into it.

    ``doc`` must ascend. A row has the ids of its documents and how many of its hashes each one has.
    """
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, doc = part[order], doc[order]
    runs = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    found, starts = np.unique(part, return_index=True)
    run_starts = np.searchsorted(runs, starts)

    def cut(values: np.ndarray, begins: np.ndarray) -> pa.Array:
        ends = np.append(begins, len(values))[1:]
        return pa.array([values[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())

    return pa.RecordBatch.from_pydict({
        "part": pa.array(found, pa.int32()), "doc_ids": cut(doc_ids[doc[runs]], run_starts),
        "counts": cut(np.diff(runs, append=len(doc)).astype("<u4"), run_starts),
        "hashes": cut(hashes.astype(kind)[order], starts), "blocks": cut(block[order], starts)})


def unpacked(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a part, their documents' ids, and which of them are blocks."""

    def joined(column: str, dtype: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(value.as_buffer(), dtype) for value in table[column]])

    return joined("hashes", kind), np.repeat(joined("doc_ids", "<i8"), joined("counts", "<u4")), joined("blocks", "?")


def hits_by_document(doc: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """A row for each document with its different hashes."""
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    doc, hashes = doc[new], hashes[new]
    ids, starts = np.unique(doc, return_index=True)
    ends = np.append(starts, len(doc))[1:]
    hits = [hashes[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "hits": pa.array(hits, pa.binary())})


def matching_blocks(table: pa.Table) -> pa.Table:
    """Probes that meet a block of a smaller document, and blocks that a larger document's probe meets."""
    hashes, doc, block = unpacked(table, "<u4")
    _, place = np.unique(hashes, return_inverse=True)
    n = place.max(initial=-1) + 1
    smallest, largest = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(smallest, place[block], doc[block])
    np.maximum.at(largest, place, doc)
    hit = (smallest[place] < doc) | block & (largest[place] > doc)
    return hits_by_document(doc[hit], hashes[hit])


def repeated_windows(table: pa.Table) -> pa.Table:
    """Windows that a smaller document has too."""
    hashes, doc, _ = unpacked(table, "<u8")
    _, place = np.unique(hashes, return_inverse=True)
    smallest = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, place, doc)
    hit = smallest[place] < doc
    return hits_by_document(doc[hit], hashes[hit])


def _encoded(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts.to_pylist()]


def without_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Per document (doc_id) ``kept``, its remaining words joined by blanks, ``n_words`` and ``n_removed``."""
    last = F.lit(2**63 - 1)
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.col(text).alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(64, -(-size // BYTES_IN_PART))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices_by_size(batch, "text")):
            hashes, begins, _, _ = word_hashes(_encoded(rows.column("text")))
            first, doc, offset = valid_runs(begins, BLOCK)
            if len(first):
                yield packed_parts(parts, rows.column("doc_id").to_numpy(), doc, run_hashes(hashes, BLOCK)[first], "<u4",
                                   offset % BLOCK == 0)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices_by_size(batch, "text")):
            hashes, begins, _, _ = word_hashes(_encoded(rows.column("text")))
            short = run_hashes(hashes, BLOCK).astype("<u4")
            met = np.zeros(len(short) + 1, np.int64)
            for i, hits in enumerate(rows.column("hits").to_pylist()):
                own = slice(begins[i], max(begins[i], begins[i + 1] - BLOCK + 1))
                met[own] = np.isin(short[own], np.frombuffer(b"".join(hits), "<u4"))
            met = np.concatenate([[0], np.cumsum(met)])
            first, doc, _ = valid_runs(begins, WINDOW)
            near = met[first + WINDOW - BLOCK + 1] > met[first]  # a short run within the window was met
            first, doc = first[near], doc[near]
            if len(first):
                yield packed_parts(parts, rows.column("doc_id").to_numpy(), doc, run_hashes(hashes, WINDOW)[first], "<u8",
                                   np.zeros(len(first), bool))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices_by_size(batch, "text")):
            kept, n_words, n_removed = [], [], []
            for whole, hits in zip(_encoded(rows.column("text")), rows.column("hits").to_pylist(), strict=True):
                words = whole.split()
                n_words.append(len(words))
                if hits:
                    runs = run_hashes(word_hashes([whole])[0], WINDOW)
                    at = np.flatnonzero(np.isin(runs, np.frombuffer(b"".join(hits), "<u8")))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.subtract.at(change, at + WINDOW, 1)
                    words = [w for w, covered in zip(words, np.cumsum(change).tolist(), strict=False) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "kept": pa.array(kept, pa.string()),
                                              "n_words": pa.array(n_words, pa.int64()),
                                              "n_removed": pa.array(n_removed, pa.int64())})

    def matched(packed: DataFrame, match: Callable[[pa.Table], pa.Table]) -> DataFrame:
        hits = packed.groupBy("part").applyInArrow(match, "doc_id bigint, hits binary")
        return hits.groupBy("doc_id").agg(F.collect_list("hits").alias("hits"))

    blocks = matched(documents.mapInArrow(probes, PACKED), matching_blocks)
    repeats = matched(documents.join(blocks, "doc_id").mapInArrow(windows, PACKED), repeated_windows)
    cleaned = documents.join(repeats, "doc_id", "left").mapInArrow(
        clean, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", last))


def deduplicated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its words, how many of them were removed, and the digest of the rest."""
    cleaned = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
