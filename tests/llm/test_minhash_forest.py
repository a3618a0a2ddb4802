import random

import numpy as np
import pyarrow as pa

from pettyledger.llm import minhash_forest
from pettyledger.llm.batches import small_batches
from pettyledger.llm.components import connected_components


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, percent):
    """Classes of documents by comparing all pairs of sets."""
    sets = {}
    for i, text in rows:
        words = lowered(text or "")
        for blank in "\t\n\x0b\x0c\r":
            words = words.replace(blank, " ")
        words = [w for w in words.split(" ") if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for j, other in sets.items():
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    low[i] = min(low[i], low[j])
    return {i: (len(s), low[i]) for i, s in sets.items()}


def made_up_documents():
    draw = random.Random(11)
    rows = []
    for group in range(12):
        words = [f"w{draw.randrange(400)}é" for _ in range(draw.choice([30, 80, 200]))]
        for _ in range(draw.choice([1, 3, 10])):
            copy = list(words)
            for _ in range(draw.randint(0, len(words) // 50 + 1)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 3 + 5, draw.choice([" ", "\n", "\t "]).join(copy)))
    odd = [None, "", "  \n", "one", "ONE ", "one two", "one\x1ctwo", "a b c d e", "A b c d E", "x " * 50_000]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for percent in (80, 85):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_forest.near_duplicates(df, percent).collect()}
        assert found == brute_force(rows, percent)


def test_links_within_a_large_family_of_templated_pages(spark):
    draw = random.Random(5)
    texts, changes = [], {}
    for i in range(400):
        # every fifth page shares three of its twelve changes with the one before, and so overlaps by 86 percent
        shared = dict(list(changes.items())[:3]) if i % 5 == 1 else {}
        others = draw.sample([k for k in range(5, 1195, 5) if k not in shared], 12 - len(shared))
        changes = shared | {k: f"c{i}" for k in others}
        texts.append((i, " ".join(changes.get(k, f"w{k}") for k in range(1200))))
    sets = [{hash(tuple(run)) for run in zip(*[text.split()[k:] for k in range(5)], strict=False)} for _, text in texts]
    low = list(range(400))
    links = []
    for j in range(400):
        for i in range(j):
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                links.append((i, j))
    for _ in links:
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    assert len(set(low)) > 200
    found = minhash_forest.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(low))


def test_pages_of_one_template_with_too_many_changes_are_not_compared(spark):
    texts = []
    for i in range(300):
        changed = {(i * 7 + k * 50) % 150: f"c{i}x{k}" for k in range(3)}  # 15 of 146 runs each
        texts.append((i, " ".join(changed.get(k, f"w{k}") for k in range(150))))
    pages = spark.createDataFrame(texts, "doc_id long, text string")
    signed = minhash_forest.signatures(pages).selectExpr("doc_id", "doc_id as component", "n_shingles")
    rarest = minhash_forest.rarest_runs(pages, minhash_forest.run_counts(pages), 85)
    middle = signed.where("doc_id * 7 % 50 between 4 and 45")  # whose changes lie apart from both ends
    assert middle.count() > 200
    assert minhash_forest.comparable_runs(middle, rarest, 85).count() == 0


def test_sketches_tell_linked_sets_from_unlike_ones():
    numbers, least = np.random.default_rng(5), minhash_forest.least_agreeing_bits(85)

    def agreeing(common, own):
        shared = numbers.integers(0, 2**63, common, np.uint64)
        one, other = (np.frombuffer(minhash_forest.sketch(minhash_forest.signature(np.concatenate(
            [shared, numbers.integers(0, 2**63, own, np.uint64)]))), np.uint8) for _ in range(2))
        return 8 * len(one) - int(np.bitwise_count(one ^ other).sum())

    assert sum(agreeing(170, 15) >= least for _ in range(300)) >= 297  # 170 of 200 elements shared: just linked
    assert sum(agreeing(80, 60) >= least for _ in range(300)) <= 6  # 80 of 200


def test_runs_are_counted_in_all_documents(spark):
    texts = spark.range(12_000).selectExpr("id as doc_id", "concat('one two three four five ', id) as text")
    counts = minhash_forest.run_counts(texts)
    shared = minhash_forest.shingle_sets(["one two three four five"])[0]
    assert counts.sum() == 24_000 and counts[minhash_forest.slots_of(shared)[0]] >= 12_000


def test_counts_of_runs_take_few_rows(spark):
    texts = spark.range(3_000).selectExpr("id as doc_id", "concat('one two three four five ', id) as text")
    counts = minhash_forest.block_counts(texts)
    assert counts.count() == minhash_forest.SLOTS // minhash_forest.SLOTS_IN_BLOCK <= 256


def test_small_batches_hold_few_rows_and_end_with_their_block(spark):
    def sizes():
        rows = spark.range(0, 5_000, 1, 1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n bigint").collect()
        return [row.n for row in rows]

    before = sizes()
    with small_batches(spark):
        assert max(sizes()) <= 1_000
    assert sizes() == before


def test_empty_table(spark):
    assert minhash_forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(200, 260)] + [(7, 200)]
    links = spark.createDataFrame(chain + star + [(5, 5), (9, 8), (8, 9)], "a long, b long").repartition(5)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(100, 181), 100), **dict.fromkeys([7, *range(200, 260)], 7), 9: 8, 8: 8}
