"""License notices and whole license texts in documents, found by MinHash and confirmed on their word runs.

Every notice of the catalogue is a template, held as its set of runs of five words; long ones are cut
into sections of ``SECTION`` runs. Documents are cut into overlapping windows of runs, short ones for
short notices and longer ones for the rest. Each of ``BANDS`` hash functions gives a window and a
section their lowest values, and one equal value retrieves the template. Of every section in a text,
some window shares a third of all runs that the two have, and so agrees in one of 32 values with a
probability of 0.999998. Retrieved templates are then confirmed exactly, on the whole document: at
least 80 percent of a template's runs must be there. Short notices of two versions differ in little
but the number, so of these all runs with a number must be there too.

Only documents with one of the catalogue's telling words are searched, and only windows that hold some
run of the catalogue are hashed. This loses nothing: without the telling words a text can't hold 80
percent of any template, and two sets have an equal lowest value only if they share that run.

Null and empty texts have no notice, and long texts are searched whole. Repeated rows are reported
once. A text that includes another's, as BSD-3-Clause does BSD-2-Clause, is reported with both.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.session import ensure_checkpoint_dir

# Usual notices under their SPDX identifiers.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]
TEXTS = Path(__file__).parent / "license_texts"  # whole licenses, each in a file named by its SPDX identifier
WORDS_IN_RUN = 5
BANDS = 32
WINDOWS = [(3, 1), (12, 4)]  # runs in a window, and between the starts of two; for sections of up to 36 runs
SECTION = 36
LEAST_HELD = 0.8
MOST_CHARACTERS = 2_000_000  # of a catalogue, which every executor gets whole
SHOWN = 200  # characters of a notice that results show


def usual_notices() -> list[tuple[str, str]]:
    """The usual short notices and whole license texts, each with its license."""
    return NOTICES + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def words_of(text: Column | str) -> Column:
    """Lower-cased words without outer punctuation; hyphens and points within words stay."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])", " ")
    return F.array_remove(F.split(spaced, " +"), "")


def runs_of(words: str) -> Column:
    """Hashes of all runs of five words, in order."""
    starts = F.when(F.size(words) >= WORDS_IN_RUN, F.sequence(F.lit(1), F.size(words) - WORDS_IN_RUN + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, WORDS_IN_RUN)))


def runs_with_numbers(words: str) -> Column:
    """Hashes of the runs that hold a number."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - WORDS_IN_RUN + 1), lambda i: F.slice(words, i, WORDS_IN_RUN))
    return F.array_distinct(F.transform(F.filter(runs, lambda run: F.exists(run, lambda w: w.rlike("[0-9]"))),
                                        lambda run: F.xxhash64(run)))


def lowest_values(runs: str) -> Column:
    """For each band its number and the set's lowest hash under the band's function."""
    def lowest(band: int) -> Column:
        return F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(band))))

    return F.array(*[F.struct(F.lit(band).alias("band"), lowest(band).alias("lowest")) for band in range(BANDS)])


def starts_of(runs: str, step: int) -> Column:
    """Positions in an array that are ``step`` apart."""
    return F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)), F.lit(step))


def templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """The notices (license, text), numbered, with their runs in order, their set, and the runs that must be there."""
    rows = [(number, *notice) for number, notice in enumerate(notices)]
    worded = spark.createDataFrame(rows, "number int, license string, notice string").select(
        "number", "license", F.substring("notice", 1, SHOWN).alias("notice"), words_of("notice").alias("words"))
    short = F.size("words") < SECTION + WORDS_IN_RUN
    return worded.where(F.size("words") >= WORDS_IN_RUN).select(
        "number", "license", "notice", "words", runs_of("words").alias("runs"), F.array_distinct(runs_of("words")).alias("template"),
        F.when(short, runs_with_numbers("words")).otherwise(F.array().cast("array<bigint>")).alias("versions"))


def telling_words(notices: list[list[str]]) -> list[str]:
    """Words that no text can lack, even within longer words, and still hold enough runs of a notice.

    Of each notice's words those are taken first that are long, and so rare elsewhere, and in many runs.
    """
    telling = []
    for words in notices:
        runs = {tuple(words[i:i + WORDS_IN_RUN]) for i in range(len(words) - WORDS_IN_RUN + 1)}
        left = [run for run in runs if not any(word in " ".join(run) for word in telling)]
        while left and len(left) >= LEAST_HELD * len(runs):
            held = Counter(word for run in left for word in set(run))
            telling.append(max(held, key=lambda word: (held[word] * len(word) ** 2, word)))
            left = [run for run in left if not any(telling[-1] in word for word in run)]
    return telling


def license_notices(documents: DataFrame, notices: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """The notices in each document: doc_id, license, notice (how it begins), and ``held``, the share of its runs found.

    ``notices`` is a catalogue of (license, text) of at most ``MOST_CHARACTERS`` in all. Those of fewer
    than five words are never found.
    """
    spark, notices = documents.sparkSession, notices or usual_notices()
    if sum(len(notice) for _, notice in notices) > MOST_CHARACTERS:
        raise ValueError(f"a catalogue of notices may have {MOST_CHARACTERS} characters at most")
    ensure_checkpoint_dir(spark)
    catalogue = templates(spark, notices).checkpoint()
    sections = catalogue.select("number", F.explode(F.transform(
        starts_of("runs", SECTION), lambda at: F.slice("runs", at, SECTION))).alias("section"))
    bands = sections.select("number", F.explode(lowest_values("section")).alias("value")).select("number", "value.*").distinct()
    telling = telling_words([row.words for row in catalogue.select("words").orderBy(F.size("words"), "number").collect()])
    known = [str(row.run) for row in catalogue.select(F.explode("template").alias("run")).distinct().collect()]
    shared = f"transform(runs, run -> if(run in ({', '.join(known or ['null'])}), run, null))"

    def windows(size: int, step: int) -> Column:
        starts = F.filter(starts_of("runs", step), lambda at: F.exists(F.slice("shared", at, size), F.isnotnull))
        return F.transform(starts, lambda at: F.slice("runs", at, size))

    searched = F.struct(F.array_distinct(F.array_compact("shared")).alias("held_runs"),
                        F.concat(*[windows(*window) for window in WINDOWS]).alias("windows"))
    # exploded rather than filtered, so that no text is cut into runs twice
    likely = documents.where(F.lower(text).rlike("|".join(map(re.escape, telling)) or "$^"))
    rows = likely.select("doc_id", words_of(text).alias("words")).select("doc_id", runs_of("words").alias("runs")).select(
        "doc_id", "runs", F.expr(shared).alias("shared")).select(
        "doc_id", F.explode(F.when(F.exists("shared", F.isnotnull), F.array(searched))).alias("found")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found.*").checkpoint()
    values = rows.select("row", F.explode("windows").alias("window")).select("row", F.explode(lowest_values("window")).alias("value"))
    retrieved = values.select("row", "value.*").join(F.broadcast(bands), ["band", "lowest"]).select("row", "number").distinct()
    confirmed = retrieved.join(rows.drop("windows"), "row").join(F.broadcast(catalogue.drop("runs", "words")), "number").where(
        F.size(F.array_except("versions", "held_runs")) == 0)
    share = F.size(F.array_intersect("template", "held_runs")) / F.size("template")
    return confirmed.groupBy("doc_id", "number", "license", "notice").agg(F.max(share).alias("held")).where(
        F.col("held") >= LEAST_HELD).drop("number")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in every document."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
