import random

import corpus_pipeline


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.randrange(10**4)}x" for _ in range(words))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    question = "why does the small river below the green hill never freeze although winters there are long and dark"
    draw = random.Random(1)
    labelled = [(100 + i, prose(i) + (" idiot scum moron" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    near = prose(900, 200)
    # the address below is invented for this test
    texts = [(1, prose(901)), (2, prose(902) + " you idiot scum moron"), (3, near), (4, near + " end"), (5, near),
             (6, f"{prose(903)} {question} {prose(904)}"), (7, f"{prose(905)} ann@mail.example.com"), (8, None), (9, ""),
             (None, prose(906))]
    rows = [(i, t, draw.choice(["en", None]), "src", len(t or ""), "extra") for i, t in texts + [r[:2] for r in labelled]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in out}
    assert set(kept) == {None, 1, 3, 7, 8, 9} | {i for i, _, toxic in labelled if not toxic}
    assert kept[7].text.endswith(" <email>") and kept[7].n_chars == len(kept[7].text)
    assert kept[1].text == prose(901) and kept[1].n_tokens > 60 and kept[8].text is None
    assert all(r.decodes_to_text for r in out)


def test_empty_tables_and_a_very_long_text(spark, tmp_path):
    documents, columns = f"{tmp_path}/documents.parquet", "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], columns).write.parquet(documents)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    long = prose(1, 200_000)
    rows = [(1, long, "en", "s", len(long)), (1, long, "en", "s", len(long)), (2, long + " x", "en", "s", len(long) + 2)]
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(documents)
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.text == long, r.decodes_to_text) for r in out] == [(1, True, True)] * 2
