"""Document fingerprints after I-Match: what remains of a text once common and rare terms are left out.

The lexicon holds the terms whose document frequency lies within a band: very common terms tell
nothing, and very rare ones change with any edit. A text's distinct lexicon terms are sorted, and
many randomised subsets of the lexicon each give one hash of those terms that they hold. An edit
changes the hashes of only those subsets that it touches, so the share of equal hashes tells how
alike two texts are. Subsets come in several densities, since a sparse one suits a long text and a
dense one a short text; densities at which a text's terms crowd the subsets are left out.

A fingerprint is an expression over a text column: texts are not shuffled, and only the counts of
the terms are. The lexicon is sent to all tasks. It can't outgrow them, because at most as many terms
reach the least document share as a mean document has distinct terms, divided by that share.

Terms are lower-cased words between blanks (U+0020, U+0009 to U+000D), known by their 64-bit hash.
A text without a lexicon term is fingerprinted by all of its terms. Null and empty texts have the
empty fingerprint and are alike only to each other. Equal texts always have equal fingerprints.
Repeated rows count as documents of their own. The other columns are never looked at.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.001  # of all documents that hold a lexicon term
MOST_SHARE = 0.1
DENSITIES = 8  # the first holds each lexicon term in one of its subsets, each next one half as many
SUBSETS = 16  # of the lexicon for each density, without common terms
CROWD = 64  # lexicon terms of a text at one density; with more, its subsets would change with any edit
BLANKS = " \t\n\v\f\r"
BUCKETS = 1 << 16  # of the lexicon, by the last bits of a term's hash


def distinct_terms(text: Column | str) -> Column:
    """The hashes of a text's different terms."""
    trimmed = F.trim(F.lower(text), F.lit(BLANKS))
    hashed = F.array_distinct(F.transform(F.split(trimmed, f"[{BLANKS}]+"), lambda word: F.xxhash64(word)))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(hashed)


def _bucket(term: Column) -> Column:
    return term.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def lexicon(documents: DataFrame, text: str = "text", least_share: float = LEAST_SHARE,
            most_share: float = MOST_SHARE) -> str:
    """The terms within the band, as a JSON array in which those with equal last bits form one inner array."""
    n = documents.count()
    counts = documents.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").count()
    banded = counts.where(F.col("count").between(least_share * n, most_share * n)).select("term")
    buckets = [[] for _ in range(BUCKETS)]
    for term, in banded.collect():
        buckets[term % BUCKETS].append(term)
    return json.dumps(buckets, separators=(",", ":"))


def fingerprint(text: Column | str, terms_kept: str) -> Column:
    """The fingerprint of a text column by a ``lexicon``: the hashes of all subsets that hold terms of the text.

    Each is two digits for the subset and four for the hash; blanks separate them.
    """
    buckets = F.from_json(F.lit(terms_kept), "array<array<bigint>>")  # a constant, so it is read only once
    subsets = F.array(*[F.lit(i).cast("long") for i in range(SUBSETS)])

    def named(value: Column, use: Callable[[Column], Column]) -> Column:
        """Give a value a name by way of an array, so that it is worked out only once."""
        return F.transform(F.array(value), use)[0]

    def banded(terms: Column) -> Column:
        kept = F.filter(terms, lambda term: F.array_contains(F.get(buckets, _bucket(term)), term))
        return named(kept, lambda k: F.sort_array(F.when(F.size(k) > 0, k).otherwise(terms)))

    def hashes(terms: Column, density: int) -> Column:
        def of_subsets(thinned: Column) -> Column:
            parts = F.transform(subsets, lambda subset: F.filter(
                thinned, lambda term: F.shiftright(term, 40).bitwiseAND(F.lit(SUBSETS - 1)) == subset))
            hashed = F.array_compact(F.transform(parts, lambda part, i: F.when(F.size(part) > 0, F.concat(
                F.lpad(F.hex(i + density * SUBSETS), 2, "0"), F.right(F.hex(F.xxhash64(part)), F.lit(4))))))
            if density == DENSITIES - 1:
                return hashed
            return F.when(F.size(thinned) <= CROWD, hashed).otherwise(F.array().cast("array<string>"))
        return named(F.filter(terms, lambda term: term.bitwiseAND(F.lit((1 << density) - 1)) == 0), of_subsets)

    found = named(distinct_terms(F.coalesce(text, F.lit(""))), banded)
    return named(found, lambda terms: F.array_join(F.concat(*[hashes(terms, d) for d in range(DENSITIES)]), " "))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Of the subsets' hashes that either fingerprint has, the share that both have (0 to 1)."""
    a, b = F.split(one, " "), F.split(other, " ")
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
