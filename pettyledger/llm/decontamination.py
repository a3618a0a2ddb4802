"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts are brought to a template: numbers, names (capitalised words, but not those that usually begin
a sentence) and units after numbers become typed placeholders, everything else is lower-cased, without
punctuation. Items are also searched with fewer or no names replaced, as copies in other case have them.
Runs of five template words are hashed, and documents are joined with the benchmark on the hashes.
Where a document follows an item far enough, the values behind the placeholders are compared: a
re-parameterised question replaces each value by one other value throughout, so a passage whose
replacements contradict each other is no leak. Similar passages of a document are compared one by one.

Null and empty texts match nothing, nor do items with fewer than five words. Repeated documents and
items are reported alike. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.session import ensure_checkpoint_dir

WORDS_IN_RUN = 5
LEAST_SHARE = 0.8  # of an item's runs that a document must hold
LONG_PASSAGE = 20  # runs that are a leak even if the item is much longer
DRIFT = 10  # words by which insertions and omissions may shift parts of a passage
BROADCAST_RUNS = 500_000  # benchmark runs up to which they are sent to every executor (about 20 MB)
UNITS = ("mm|cm|m|km|in|ft|mi|miles?|metres?|meters?|mg|g|kg|lb|lbs|pounds?|ml|l|litres?|liters?|s|sec|seconds?|min|"
         "minutes?|h|hours?|days?|weeks?|months?|years?|kmh|mph|usd|eur|dollars?|euros?|cents?|percent|degrees?")
# Placeholders are private-use characters, which no punctuation or letter class holds.
NUMBER, UNIT, NAME = "\uE001", "\uE002", "\uE003"
# Words that begin sentences and are no names there.
OPENERS = ("A|About|After|All|Also|Although|An|And|Another|Are|As|Assume|At|Because|Before|Both|But|By|Calculate|Can|Compute|"
           "Consider|Could|Despite|Did|Do|Does|Due|During|Each|Either|Every|Explain|Find|First|For|From|Given|Had|Has|Have|He|"
           "Her|Here|His|How|However|If|In|Into|Is|It|Its|Last|Later|Let|Many|More|Most|My|Next|No|Not|Now|Of|On|Once|One|Only|"
           "Or|Our|Over|Please|Round|She|Should|Show|Since|So|Solve|Some|Suppose|That|The|Their|Then|There|These|They|This|"
           "Those|Three|To|Today|Two|Under|Until|We|Were|Was|What|When|Where|Which|While|Who|Whose|Why|Will|With|Would|"
           "Write|Yesterday|Yet|You|Your")
# Capitalised words after a word, comma or semicolon, and those that are also names at the start of a sentence.
# The capital is tested first, being rare.
NAMED_WITHIN = r"\p{Lu}(?<=[\p{L}\p{N},;]\s.)\p{Ll}+(?![\p{L}\p{N}])"
NAMED = (r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:(?<=[\p{L}\p{N},;]\s)|"
         rf"(?!(?:{OPENERS})(?![\p{{L}}\p{{N}}])))\p{{Lu}}\p{{Ll}}+(?![\p{{L}}\p{{N}}])")
PUNCTUATION = r"[\p{P}\p{S}]+"


def words_of(text: Column | str) -> Column:
    """The words of a text without any punctuation; an empty array if there are none."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), PUNCTUATION, "")
    return F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), "")


def template_text(text: Column | str, named: str | None = NAMED) -> Column:
    """The text in lower case with a placeholder for each number, unit and name, word for word."""
    unnamed = F.regexp_replace(text, named, NAME) if named else text
    plain = F.lower(F.regexp_replace(unnamed, PUNCTUATION, ""))
    numbered = F.regexp_replace(plain, r"(?<!\S)\p{N}+(?!\S)", NUMBER)
    return F.when(F.col("has_digits"), F.regexp_replace(numbered, rf"(?<={NUMBER}\s)(?:{UNITS})(?!\S)", UNIT)).otherwise(plain)


def run_hashes(template: str) -> Column:
    """A hash for each run of template words, in order."""
    starts = F.when(F.size(template) >= WORDS_IN_RUN, F.sequence(F.lit(1), F.size(template) - WORDS_IN_RUN + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                       lambda i: F.xxhash64(F.slice(template, i, WORDS_IN_RUN)))


def templated(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, the text's words and their template, which has as many entries.

    ``few_names`` and ``no_names`` are templates in which names that begin a sentence, or all, stay words.
    """
    marked = df.select(key, F.col(text).alias("text"), F.col(text).rlike(r"\p{N}").alias("has_digits"))
    return marked.select(key, words_of("text").alias("words"), words_of(template_text("text")).alias("template"),
                         words_of(template_text("text", NAMED_WITHIN)).alias("few_names"),
                         words_of(template_text("text", None)).alias("no_names"))


def item_runs(items: DataFrame) -> DataFrame:
    """The items' runs in each of their templates.

    ``item_at`` tells where a run stands, and ``first`` where its main template first stands in the item.
    """
    runs = items.select("item_id", run_hashes("template").alias("runs"), run_hashes("few_names").alias("few"),
                        run_hashes("no_names").alias("none"))
    firsts = F.transform("runs", lambda run: F.array_position("runs", run))
    placed = runs.select("*", F.posexplode(firsts).alias("item_at", "first"))
    hashes = F.array(*[F.get(name, F.col("item_at")) for name in ("runs", "few", "none")])
    return placed.select("item_id", "item_at", "first", F.explode(F.array_distinct(hashes)).alias("run"))


def leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Pairs of a document (doc_id) and a benchmark item (item_id) that it holds.

    ``n_runs`` is the number of the item's different runs in the matching passage, ``share`` their part
    of all its runs, and ``changed`` tells whether numbers, names or units differ from the item's.
    """
    items = templated(benchmark.distinct(), "item_id", "text")
    runs = item_runs(items).groupBy("item_id", "run").agg(F.min("item_at").alias("item_at"), F.min("first").alias("first"))
    sizes = runs.groupBy("item_id").agg(F.count_distinct("first").alias("item_runs"))
    n_runs = runs.count()
    runs = F.broadcast(runs) if n_runs <= BROADCAST_RUNS else runs
    found = templated(documents, "doc_id", text).select("doc_id", F.posexplode(run_hashes("template")).alias("at", "run"))
    hits = found.join(runs, "run").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.struct("first", "item_at", "at")).alias("hits"))
    matches = hits.join(sizes, "item_id").where(long_enough(F.size(F.array_distinct("hits.first"))))
    ensure_checkpoint_dir(documents.sparkSession)
    return with_consistent_slots(matches.checkpoint(), documents, items, text)


def long_enough(n_runs: Column) -> Column:
    """Whether so many different runs of an item are a leak."""
    return (n_runs >= LEAST_SHARE * F.col("item_runs")) | (n_runs >= LONG_PASSAGE)


def with_consistent_slots(matches: DataFrame, documents: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """The matches with a passage whose changed values replace each value of the item by one other throughout.

    A document may hold several passages like the item. Each distance between places in the document and
    in the item is tried by itself, with runs up to ``DRIFT`` words off it, and for each run the nearest
    place counts. An item in scattered parts is also tried as a whole, with the earliest place of each run.
    """
    texts = documents.join(matches.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", words_of(text).alias("doc_words")).distinct()
    asked = items.select("item_id", F.col("words").alias("item_words"), "template")

    def slots(hit: Column) -> Column:
        """The item's placeholders in a run and the document's words in the same places."""
        places = F.filter(F.sequence(F.lit(0), F.lit(WORDS_IN_RUN - 1)),
                          lambda k: F.get("template", hit.item_at + k).isin(NUMBER, UNIT, NAME))
        return F.transform(places, lambda k: F.struct(F.lower(F.get("item_words", hit.item_at + k)).alias("asked"),
                                                      F.lower(F.get("doc_words", hit.at + k)).alias("found")))

    hits = matches.join(texts, "doc_id").join(asked, "item_id").select(
        "doc_id", "item_id", "item_runs", F.explode(F.transform("hits", lambda hit: F.struct(
            hit.first.alias("first"), hit.at.alias("at"), (hit.at - hit.item_at).alias("offset"), slots(hit).alias("slots")))
        ).alias("hit")).select("doc_id", "item_id", "item_runs", "hit.*")
    tried = F.concat(F.sequence(F.col("offset") - DRIFT, F.col("offset") + DRIFT), F.array(F.lit(None).cast("int")))
    pair = ["doc_id", "item_id", "item_runs"]
    nearest = hits.select("*", F.explode(tried).alias("passage")).groupBy(*pair, "passage", "first").agg(
        F.min_by("slots", F.struct(F.coalesce(F.abs(F.col("offset") - F.col("passage")), F.lit(0)), "at")).alias("slots"))
    passages = nearest.groupBy(*pair, "passage").agg(
        F.count("*").alias("n_runs"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct("slots.asked"))
    same = ~F.exists("slots", lambda s: s.asked != s.found)
    best = passages.where(long_enough(F.col("n_runs")) & consistent).groupBy(*pair).agg(
        F.max(F.struct("n_runs", same.alias("same"))).alias("best"))
    return best.select("doc_id", "item_id", "best.n_runs", (F.col("best.n_runs") / F.col("item_runs")).alias("share"),
                       (~F.col("best.same")).alias("changed"))


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
