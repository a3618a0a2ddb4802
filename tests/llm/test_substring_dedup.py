import random

import numpy as np
import pyarrow as pa

from pettyledger.llm import substring_dedup


def brute_force(rows):
    """Mark every word under a window that also starts in a smaller document."""
    words = {i: (text or "").encode().split() for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    found = {}
    for i, own in words.items():
        covered = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(k, k + 13)}
        found[i] = (len(own), len(covered), b" ".join(w for j, w in enumerate(own) if j not in covered).decode())
    return found


def test_equals_marking_every_repeated_window(spark):
    draw = random.Random(2)
    passages = [[f"p{n}é{draw.randrange(50)}" for _ in range(length)] for n, length in enumerate([12, 13, 14, 20, 60, 13])]
    rows = []
    for i in range(150):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([0, 3, 12, 13, 40, 200]))]
        for passage in draw.sample(passages, draw.randint(0, 3)):
            at = draw.randint(0, len(words))
            words[at:at] = passage
        rows.append((i * 7 % 151, draw.choice([" ", "\n", " \t"]).join(words)))
    odd = [None, "", " ", "x " * 40_000, "x " * 20, rows[3][1], rows[3][1], "a\x1cb " * 15, "a\x1cb " * 15]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hits string").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.without_repeats(df).collect()}
    assert found == brute_force(rows)


def test_null_ids_come_last(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(5, text), (None, text), (None, text + " more")], "doc_id long, text string")
    found = substring_dedup.without_repeats(df).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 20), (0, 20), (5, 0)]


def test_empty_table(spark):
    assert substring_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packed_hashes_take_bounded_room_however_many_parts_there_are():
    draw = np.random.default_rng(1)
    words = 400
    doc = np.repeat(np.arange(1_000), words)
    ids = np.arange(10**12, 10**12 + 1_000)
    hashes = draw.integers(0, 2**63, len(doc)).astype(np.uint64)
    block = draw.random(len(doc)) < 0.14
    for parts in (64, 2_000, 20_000):
        packed = substring_dedup.packed_parts(parts, ids, doc, hashes, "<u4", block)
        assert packed.nbytes - 20 * len(packed) <= 17 * len(doc)  # less what Arrow adds for each row
        back = substring_dedup.unpacked(pa.table(packed), "<u4")
        assert sorted(zip(*map(np.ndarray.tolist, back))) == sorted(
            zip(hashes.astype("<u4").tolist(), ids[doc].tolist(), block.tolist()))
