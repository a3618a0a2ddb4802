"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the tokenizer's split pattern. Pieces that are not tokens themselves are encoded
many at a time: pieces of similar length are the rows of a padded numpy matrix, and each round
merges the leftmost pair of lowest rank in every row, until no row has a pair that is a token.

Null text counts as empty and gives no tokens. Repeated rows give repeated results; an empty
table gives an empty one. A column that already has an output's name is replaced.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.batches import with_arrow_columns

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers, other symbols, and white space, each with one leading blank.
# White space is the Unicode property, which leaves out the separators U+001C to U+001F.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_TOKEN = np.int32(2**31 - 1)
LONGEST_ROW = 512  # bytes; longer pieces are merged one by one through a heap
CACHED_PIECES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from a pair of token ids to the id of the token that they make together."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ids = np.full(1 << bits, NO_TOKEN, np.int32)
        keys, ids = np.array(pairs, np.int64).reshape(-1, 2).T
        slots = self.slots(keys)
        while keys.size:
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ids[slots[placed]] = keys[placed], ids[placed]
            left = np.ones(keys.size, bool)
            left[placed] = False
            keys, ids, slots = keys[left], ids[left], (slots[left] + 1) & self.mask

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair the merged token's id, or NO_TOKEN."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        found = self.keys[slots]
        ids = np.where(found == keys, self.ids[slots], NO_TOKEN)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while open_.size:
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            same = found == keys[open_]
            ids[open_[same]] = self.ids[slots[open_[same]]]
            open_ = open_[~same & (found != -1)]
        return ids


class Encoder:
    """Encodes texts to packed little-endian unsigned 32-bit token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [self.split(t or "") for t in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list(set().union(*cut) - self.cache.keys())
        self.cache.update(zip(new, self.encode_pieces([p.encode("utf-8", "replace") for p in new]), strict=True))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in cut]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        out = [b""] * len(pieces)
        rows_by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self.encode_long(piece)
            else:
                # buckets by length: every length up to 16 bytes, then powers of two
                width = len(piece) if len(piece) <= 16 else 1 << (len(piece) - 1).bit_length()
                rows_by_width.setdefault(width, []).append(i)
        for width, rows in rows_by_width.items():
            step = max(1, 1_000_000 // width)
            for start in range(0, len(rows), step):
                self.encode_matrix(pieces, rows[start:start + step], width, out)
        return out

    def encode_matrix(self, pieces: list[bytes], rows: list[int], width: int, out: list[bytes]) -> None:
        lengths = np.array([len(pieces[i]) for i in rows])
        raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in rows]), np.uint8)
        ids = self.byte_ids[raw].reshape(-1, width)
        merges = self.pairs.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1)
        merges[np.arange(1, width) >= lengths[:, None]] = NO_TOKEN  # pairs that reach into the padding
        rows_left = np.array(rows)
        while rows_left.size:
            at = merges.argmin(axis=1) if merges.shape[1] else np.zeros(rows_left.size, np.int64)
            every = np.arange(rows_left.size)
            best = merges[every, at] if merges.shape[1] else np.full(rows_left.size, NO_TOKEN)
            done = best == NO_TOKEN
            if done.any():
                data, size = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, (row, length) in enumerate(zip(rows_left[done].tolist(), lengths[done].tolist(), strict=True)):
                    out[row] = data[k * size:k * size + 4 * length]
                go_on = ~done
                ids, merges, lengths, rows_left = ids[go_on], merges[go_on], lengths[go_on], rows_left[go_on]
                at, best, every = at[go_on], best[go_on], np.arange(rows_left.size)
                if not rows_left.size:
                    break
            # the merged token takes the left place; the right place is squeezed out of every row
            ids[every, at] = best
            stay = np.ones(ids.shape, bool)
            stay[every, at + 1] = False
            ids = ids[stay].reshape(rows_left.size, -1)
            stay = np.ones(merges.shape, bool)
            stay[every, at] = False
            merges = merges[stay].reshape(rows_left.size, -1)
            lengths = lengths - 1
            has_right = np.flatnonzero(at + 1 < lengths)
            merges[has_right, at[has_right]] = self.pairs.merged(best[has_right], ids[has_right, at[has_right] + 1])
            has_left = np.flatnonzero(at > 0)
            merges[has_left, at[has_left] - 1] = self.pairs.merged(ids[has_left, at[has_left] - 1], best[has_left])

    def encode_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, found through a heap instead of whole rounds."""
        tokens: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
        heap = [(self.ranks[pair], i, pair) for i in range(len(piece) - 1) if (pair := piece[i:i + 2]) in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            right = after[i]
            if tokens[i] is None or right == len(piece) or tokens[i] + tokens[right] != pair:
                continue
            tokens[i], tokens[right], after[i] = pair, None, after[right]
            if after[i] < len(piece):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(piece):
                    joined = tokens[left] + tokens[after[left]]
                    if joined in self.ranks:
                        heapq.heappush(heap, (self.ranks[joined], left, joined))
        return b"".join(self.ranks[t].to_bytes(4, "little") for t in tokens if t is not None)

    def decoded(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class TaskEncoder:
    """Sent to each task, which builds the encoder when it first needs it and drops it at its end.

    Python workers outlive tasks, so an encoder kept in a global would take memory from later, other work.
    """

    def __init__(self, ranks_file: Broadcast[bytes], pattern: str) -> None:
        self.ranks_file, self.pattern = ranks_file, pattern

    @functools.cached_property
    def encoder(self) -> Encoder:
        lines = self.ranks_file.value.splitlines()
        return Encoder({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, self.pattern)


def encode(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN,
           keep_text: bool = True) -> DataFrame:
    """``df`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens`` (long)."""
    with open(ranks_path, "rb") as file:
        held = TaskEncoder(df.sparkSession.sparkContext.broadcast(file.read()), pattern)

    def compute(texts: pa.Array) -> list[pa.Array]:
        packed = held.encoder.encode(texts.to_pylist())
        return [pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64())]

    return with_arrow_columns(df, text, "token_ids binary, n_tokens bigint", compute, keep_input=keep_text)


def encode_verified(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """As ``encode``, with ``decodes_to_text``: whether the ids give back the text's bytes.

    Both happen in one step, so that a task needs only one encoder.
    """
    with open(ranks_path, "rb") as file:
        held = TaskEncoder(df.sparkSession.sparkContext.broadcast(file.read()), pattern)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder, values = held.encoder, texts.to_pylist()
        packed = encoder.encode(values)
        same = [encoder.decoded(ids) == (value or "").encode() for ids, value in zip(packed, values, strict=True)]
        return [pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(same, pa.bool_())]

    return with_arrow_columns(df, text, "token_ids binary, n_tokens bigint, decodes_to_text boolean", compute)


def decode(df: DataFrame, ranks_path: str, token_ids: str = "token_ids", keep_ids: bool = True) -> DataFrame:
    """``df`` with ``decoded`` (binary): the bytes of the packed ids' tokens. Null ids give no bytes."""
    with open(ranks_path, "rb") as file:
        held = TaskEncoder(df.sparkSession.sparkContext.broadcast(file.read()), SPLIT_PATTERN)

    def compute(packed: pa.Array) -> list[pa.Array]:
        encoder = held.encoder
        return [pa.array([encoder.decoded(ids or b"") for ids in packed.to_pylist()], pa.binary())]

    return with_arrow_columns(df, token_ids, "decoded binary", compute, keep_input=keep_ids)


def token_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of the bytes they decode to."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, ranks_path, keep_text=False)
    return decode(encoded.withColumn("ids_sha256", F.sha2("token_ids", 256)), ranks_path, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
