from pettyledger.llm import decontamination

# Invented questions and documents.
QUESTION = ("A train leaves the old station at 9 with Alice on board and travels 120 km before it meets Bob who waited "
            "since 9 and asks how many hours it took")
PLAIN = "why does the small river below the green hill never freeze although winters there are long and dark"


def found(spark, documents, benchmark=((1, QUESTION), (2, PLAIN), (3, "too short"), (4, None))):
    docs = spark.createDataFrame(documents, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(list(benchmark), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in decontamination.leaks(docs, items).collect()}


def test_exact_changed_and_contradicting_questions(spark):
    changed = QUESTION.replace("9", "7").replace("Alice", "Carol").replace("120 km", "80 miles")
    contradicting = QUESTION.replace("at 9", "at 7")  # one value, replaced in one of two places
    around = "some other words come first. {} and then, others follow".format
    documents = [
        (10, around(QUESTION), "x"), (11, around(changed), "x"), (12, around(contradicting), "x"), (13, PLAIN.upper(), "x"),
        (14, " ".join(reversed(PLAIN.split())), "x"), (15, None, "x"), (16, "", "x"), (17, "too short", "x"),
        (18, "word " * 30_000 + PLAIN, "x"), (10, around(QUESTION), "x"), (19, PLAIN[:40], "x"),
        (20, f"{PLAIN}\n{QUESTION}", "x"),
    ]
    assert found(spark, documents) == {(10, 1): False, (11, 1): True, (13, 2): False, (18, 2): False, (20, 1): False,
                                       (20, 2): False}


def test_similar_sentences_before_the_question_do_not_hide_it(spark):
    sold = "The old shop sells 12 red apples each day to Anna and she then pays 12 coins for all of them"
    before = "Yesterday the other shop sells 7 red apples each week. "
    documents = [
        (1, before + sold, "x"), (2, before + sold.replace("12", "30"), "x"), (3, before + sold.replace("12 coins", "9 coins"), "x"),
        (4, f"{sold.replace('12 coins', '9 coins')}. {before} {sold}", "x"),
        (5, before + sold.replace("each day", "each long and rainy day"), "x"),
    ]
    # the fifth lacks too many runs
    assert found(spark, documents, [(1, sold)]) == {(1, 1): False, (2, 1): True, (4, 1): False}


def test_other_names_and_other_case(spark):
    inner = "Tom has 3 red apples in his bag. Tom gives 2 of them to a friend. How many red apples does Tom have now?"
    opening = "Tom has 3 red apples. Tom eats 2 of them. How many red apples are left now?"
    cased = "In the old town Anna met Bob and Carl, then Dora saw Emil near the green gate"
    documents = [(1, inner.replace("Tom", "Ben"), "x"), (2, opening.replace("Tom", "Ben"), "x"), (3, cased.lower(), "x"),
                 (4, cased.upper(), "x"), (5, inner.replace("Tom gives", "Ben gives"), "x"),
                 (6, "Tell me: " + inner[0].lower() + inner[1:], "x")]
    assert found(spark, documents, [(1, inner), (2, opening), (3, cased)]) == {
        (1, 1): True, (2, 2): True, (3, 3): False, (4, 3): False, (6, 1): False}


def test_empty_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, QUESTION, "x")], []) == {}
