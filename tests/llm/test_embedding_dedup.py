import numpy as np

from pettyledger.llm import embedding_dedup


def brute_force(rows, least=0.95):
    """Links and classes from the cosines of all pairs."""
    links = {i: set() for i, _ in rows}
    fine = [(i, np.array(v, float)) for i, v in rows
            if v and len(v) == 16 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    for i, v in fine:
        for j, w in fine:
            if i != j and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i].add(j)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = (len(links[i]), min(seen))
    return found


def made_up_vectors():
    draw = np.random.default_rng(4)
    rows = []
    for size in [1] * 200 + [2] * 30 + [5] * 10 + [120]:
        centre = draw.normal(size=16)
        rows += [centre + draw.normal(scale=0.12, size=16) for _ in range(size)]
    order = draw.permutation(len(rows))
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 3,
           [1e-30] * 16, [1e30] * 16]
    return [(int(i), np.float32(v).tolist()) for i, v in zip(order, rows, strict=True)] + [
        (10_000 + i, v) for i, v in enumerate(odd)]


def test_links_and_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rows = made_up_vectors()
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, n_links string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(df, reach=99.0).collect()}
    assert found == brute_force(rows)
    usual = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(df).collect()}
    assert sum(usual.values()) >= 0.98 * sum(n for n, _ in found.values())


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
