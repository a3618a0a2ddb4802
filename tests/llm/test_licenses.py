import random
import re

from pettyledger.llm import licenses


def test_notices_among_other_text(spark):
    filler = " and so the work went on," * 300
    long_notice = next(text for name, text in licenses.NOTICES if name == "GPL-3.0-or-later")
    documents = [
        (1, f"Some text.{filler}\nReleased under the MIT License.\n{filler}"),
        (2, "LICENSED under CC BY-NC 4.0."), (3, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY 4.0"),
        (4, f"{filler} {long_notice.replace('General ', 'general, ')} {filler}"), (5, "a license to fish under the old bridge"),
        (6, None), (7, ""), (8, "license"), (9, "license " * 30_000), (2, "LICENSED under CC BY-NC 4.0."),
        (10, "This work is licensed under the GNU General Public License, version 3."),
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(rows).collect()}
    assert found == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (3, "Apache-2.0"), (3, "CC-BY-4.0"),
                                         (4, "GPL-3.0-or-later"), (10, "GPL-3.0")}


def runs(text):
    """The set of five-word runs, by plain string handling."""
    words = re.findall(r"[.-]?[^\W_]+(?:[.-][^\W_]+)*", text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_whole_license_texts_equal_a_comparison_with_every_template(spark):
    texts = {path.stem: path.read_text(encoding="utf-8") for path in licenses.TEXTS.glob("*.txt")}
    numbers, documents = random.Random(3), []
    for name, text in sorted(texts.items()):
        words = text.split()
        for every in (0, 200, 30, 18, 8):  # a word in so many is replaced by another
            changed = [f"other{i}" if every and numbers.random() < 1 / every else w for i, w in enumerate(words)]
            documents.append((len(documents), f"Copyright 2020 The authors of {name}. " + " ".join(changed) + " End of file."))
        documents.append((len(documents), " ".join(words[:len(words) // 2])))
    found = {(r.doc_id, r.license): r.held for r in licenses.license_notices(
        spark.createDataFrame(documents, "doc_id long, text string"), list(texts.items())).collect()}
    expected = {}
    for i, document in documents:
        for name, text in texts.items():
            held = len(runs(document) & runs(text)) / len(runs(text))
            if held >= licenses.LEAST_HELD:
                expected[i, name] = held
    assert found == expected
    assert {name for _, name in found} == set(texts)


def test_long_notice_of_the_caller_without_the_word_license(spark):
    notice = " ".join(f"clause{i} allows use{i % 7} of part{i}" for i in range(60))
    rows = spark.createDataFrame([(1, f"Before it. {notice} After it."), (2, notice[:600]), (None, notice)], "doc_id long, text string")
    found = licenses.license_notices(rows, [("house-terms", notice), ("none", "too short")]).collect()
    assert {(r.doc_id, r.license, r.notice, r.held) for r in found} == {
        (i, "house-terms", notice[:licenses.SHOWN], 1.0) for i in (1, None)}


def test_empty_table(spark):
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
