"""Toxicity classifier whose scores don't hinge on which group a text mentions.

A logistic model over the words of a text is fitted to labelled documents. For every labelled
document that mentions a group, copies with the group's name swapped for others, or for a neutral
word, are made, and the fit penalises the squared change of the score's logit. Group names then
can't pick up weight from the company they keep, and neutral mentions aren't taken for abuse.

Null and empty texts get the score of a text without known words. Labelled rows with a null label
or without a document are left out of the fit; without any labelled rows every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.batches import with_arrow_columns

# Names of groups that may stand in for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["gay", "lesbian", "bisexual", "straight", "queer"],
    ["immigrants", "refugees", "foreigners", "citizens", "locals"],
    ["disabled", "deaf", "blind", "elderly", "young"],
]
NEUTRAL_TERM = "people"
WORDS = re.compile(r"[^\W\d_]+").findall


@dataclass
class ToxicityModel:
    """Weights of words and the logit of a text that has none of them."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -math.inf

    def score(self, text: str | None) -> float:
        words = self.weights.keys() & set(WORDS((text or "").lower()))
        logit = self.bias + math.fsum(self.weights[w] for w in words)
        return 1 / (1 + math.exp(-logit)) if logit > -700 else 0.0


def fit_words(texts: Iterable[set[str]], labels: list[int], swap_penalty: float = 1.0, sparsity: float = 0.0001,
              least_documents: int = 5, steps: int = 200) -> ToxicityModel:
    """Fit on each document's set of words: logistic loss, swap penalty, and an L1 term on weights.

    Words in fewer than ``least_documents`` documents get no weight. The L1 term leaves only words
    that tell something about the label, so long clean texts don't add up to a high score.
    """
    groups = {term: group for group in IDENTITY_TERMS for term in group}
    codes = {word: i for i, word in enumerate([*groups, NEUTRAL_TERM])}
    found, swapped = [], []
    for words in texts:
        found.append(np.array([codes.setdefault(w, len(codes)) for w in words], np.int32))
        # each swap of a term in a document changes the logit by the difference of two weights
        swapped += [(codes[term], codes[other]) for term in sorted(words & groups.keys())
                    for other in [*groups[term], NEUTRAL_TERM] if other != term and other not in words]
    if not found:
        return ToxicityModel()
    rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    columns = np.concatenate(found)
    used = np.bincount(columns, minlength=len(codes)) >= least_documents
    used[:len(groups) + 1] = True
    vocabulary = [word for word, keep in zip(codes, used.tolist(), strict=True) if keep]
    place = np.cumsum(used) - 1
    rows, columns = rows[used[columns]], place[columns[used[columns]]]
    swaps = np.array(swapped, np.int64).reshape(-1, 2)  # their codes come first, so they are places too
    del codes, found
    y, n, size = np.array(labels, float), len(labels), len(vocabulary)
    rate = min(max(y.mean(), 1e-4), 1 - 1e-4)
    w, bias = np.zeros(size), math.log(rate / (1 - rate))
    ahead, ahead_bias, momentum = w.copy(), bias, 1.0
    # step lengths from bounds on the curvature in each coordinate
    spread = np.bincount(rows, minlength=n).max(initial=1)
    used = np.bincount(columns, minlength=size) / n
    pull = np.bincount(swaps.ravel(), minlength=size) * 4 * swap_penalty / n
    step = 1 / (0.25 * used * math.sqrt(spread) * 2 + pull + 1e-3)
    for _ in range(steps):
        logits = ahead_bias + np.bincount(rows, ahead[columns], n)
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y
        slope = np.bincount(columns, error[rows], size) / n
        change = 2 * swap_penalty / n * (ahead[swaps[:, 0]] - ahead[swaps[:, 1]])
        slope += np.bincount(swaps[:, 0], change, size) - np.bincount(swaps[:, 1], change, size)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        new_bias = ahead_bias - error.mean()
        following = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        if np.dot(ahead - new, new - w) > 0:  # overshot: start the momentum again
            following = momentum = 1.0
        ahead = new + (momentum - 1) / following * (new - w)
        ahead_bias = new_bias + (momentum - 1) / following * (new_bias - bias)
        w, bias, momentum = new, new_bias, following
    return ToxicityModel({vocabulary[i]: float(w[i]) for i in np.flatnonzero(w)}, float(bias))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, **settings: float) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents (doc_id, text; doc_id, toxic), picked by a hash of the id.

    Only the picked documents' distinct words come to the driver.
    """
    picked = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    texts = with_arrow_columns(
        documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "text", "words string",
        lambda batch: [pa.array([" ".join(set(WORDS((t or "").lower()))) for t in batch.to_pylist()], pa.string())],
        keep_input=False)
    rows = texts.select("doc_id", "toxic", "words").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return fit_words((set(words.as_py().split()) for words in rows["words"]),
                     [int(toxic > 0) for toxic in rows["toxic"].to_pylist()], **settings)


def score(df: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with ``toxicity`` (double, 0 to 1) of each whole text."""
    return with_arrow_columns(df, text, "toxicity double",
                              lambda batch: [pa.array([model.score(t) for t in batch.to_pylist()], pa.float64())],
                              keep_input=keep_text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids, by checksum, that no fit sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its toxicity score, the prediction, and whether its label was held out of the fit."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scored = score(documents, fit(documents, labels), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
