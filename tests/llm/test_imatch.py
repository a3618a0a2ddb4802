import json
import random

from pyspark.sql import functions as F

from pettyledger.llm import imatch


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.4)) % 700}" for _ in range(words))


def test_lexicon_holds_the_terms_within_the_band(spark):
    texts = [prose(i) for i in range(300)] + [None, "", " W1\tw1 "]
    documents = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, term int")
    found = imatch.lexicon(documents, least_share=0.02, most_share=0.1)
    held = {}
    for text in texts:
        for word in set((text or "").lower().split()):
            held[word] = held.get(word, 0) + 1
    words = [w for w, n in held.items() if 0.02 * len(texts) <= n <= 0.1 * len(texts)]
    want = spark.createDataFrame([(w,) for w in words], "word string").select(F.xxhash64("word"))
    assert sorted(t for bucket in json.loads(found) for t in bucket) == sorted(r[0] for r in want.collect())
    assert words and len(words) < len(held)


def test_equal_texts_have_equal_fingerprints_and_edits_keep_some_hashes(spark):
    texts = [prose(i) for i in range(300)]
    rows = [(t, f"{t[:len(t) // 2]} {texts[(i + 1) % 300][:len(t) // 2]}", texts[(i + 1) % 300], " ".join(reversed(t.split())))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, edited string, other string, turned string")
    lexicon = imatch.lexicon(df, least_share=0.005, most_share=0.2)
    columns = ["text", "edited", "other", "turned"]
    prints = df.select(*[imatch.fingerprint(c, lexicon).alias(c) for c in columns])
    near = prints.select(*[imatch.likeness("text", c).alias(c) for c in columns]).collect()
    assert all(r.text == 1 and r.turned == 1 for r in near)  # the order of terms doesn't matter
    assert sum(r.edited > r.other for r in near) >= 0.95 * len(near)
    assert sum(r.other for r in near) < 0.05 * len(near)


def test_odd_texts(spark):
    long = " ".join(f"t{i}" for i in range(60_000))
    texts = [None, "", " \t\n", "the", "THE ", long, long[:len(long) // 2], "\0 ünï \U0001F600"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, terms string")
    prints = [r.f for r in df.select(imatch.fingerprint("text", imatch.lexicon(df)).alias("f")).collect()]
    assert prints[0] == prints[1] == prints[2] == "" and prints[3] == prints[4] != ""
    assert prints[5] and prints[5] != prints[6] and prints[7]
    both = spark.createDataFrame([("", ""), ("", prints[3]), (prints[5], prints[6])], "a string, b string")
    empty, different, near = (r[0] for r in both.select(imatch.likeness("a", "b")).collect())
    assert (empty, different) == (1, 0) and near < 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(imatch.fingerprint("text", imatch.lexicon(df))).collect() == []
