import random

from pettyledger.llm import toxicity


def made_up_sentences(count, seed):
    """Invented labelled sentences in which one group's name often comes with abuse."""
    draw = random.Random(seed)
    for _ in range(count):
        words = set(draw.choices("day road house tree water light paper stone".split(), k=6))
        toxic = draw.random() < 0.4
        if toxic:
            words |= set(draw.sample(["idiot", "scum", "moron"], 2))
        if draw.random() < (0.7 if toxic else 0.05):
            words.add("immigrants")
        yield words, int(toxic)


def test_neutral_mentions_score_lower_with_the_swap_penalty():
    texts, labels = zip(*made_up_sentences(1500, 1), strict=True)
    plain = toxicity.fit_words(list(texts), list(labels), swap_penalty=0.0)
    fair = toxicity.fit_words(list(texts), list(labels), swap_penalty=5.0)
    mention = "Immigrants walked down the road."
    assert plain.weights["immigrants"] > 0.4 and fair.weights["immigrants"] < 0.1 * plain.weights["immigrants"]
    assert fair.score(mention) < plain.score(mention)
    assert abs(fair.score(mention) - fair.score("Citizens walked down the road.")) < 0.02
    held_out = list(made_up_sentences(500, 2))
    assert all((fair.score(" ".join(words)) >= 0.5) == bool(toxic) for words, toxic in held_out)


def test_scores_of_a_table_with_odd_rows(spark, tmp_path):
    rows = [(i, " ".join(sorted(words)), toxic) for i, (words, toxic) in enumerate(made_up_sentences(400, 3))]
    documents = [(i, text) for i, text, _ in rows] + [(1000, None), (1001, ""), (1002, "scum idiot " * 50_000), (7, rows[7][1])]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, toxic) for i, _, toxic in rows] + [(5000, 1), (1001, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = toxicity.score_documents(spark, str(tmp_path)).collect()
    assert len(out) == len(documents)
    score = {r.doc_id: r for r in out}
    assert score[1000].score == score[1001].score < 0.5 and score[1002].predicted == 1
    right = [score[i].predicted == toxic for i, _, toxic in rows if score[i].held_out]
    assert len(right) > 40 and sum(right) / len(right) > 0.95


def test_without_labels_every_score_is_zero(spark):
    model = toxicity.fit(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity for r in toxicity.score(spark.createDataFrame([("a",)], "text string"), model).collect()] == [0.0]
