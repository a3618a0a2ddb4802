"""Personal data in texts: fixed patterns, widened by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers. What they miss
are the same data written otherwise, such as a phone number that is repeated without its country
code. So every number or address in a document that could be personal data becomes a node of a
conditional random field. Neighbours in the text share a potential, and so does each node with the
next one that holds the same digits or address, however far away. Loopy message passing then
settles the labels of a document together; what a pattern has found is fixed evidence. The field's
weights are learnt from generated notes, so they don't depend on the corpus.

Null and empty texts have no spans. Positions count code points and the end is exclusive. Repeated
rows give repeated results, and an existing column that has an output's name is replaced.
"""

from __future__ import annotations

import functools
import random
import re
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.batches import with_arrow_columns

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be personal data: addresses, numbers in the usual groups, and long plain numbers.
MENTION = re.compile(
    r"(?<![\w@])(?:[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,4}"
    r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
    r"|[0-9]{4}(?:[\x20-][0-9]{4}){3}"
    r"|(?:\+?[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}"
    r"|[0-9]{10,19})(?!\w)")
CUES = [re.compile(r"mail|contact|write", re.I), re.compile(r"\bip\b|server|host|address", re.I),
        re.compile(r"card|visa|paid|account", re.I), re.compile(r"phone|call|tel|fax|mobile", re.I),
        re.compile(r"order|ref|invoice|part|version|\bid\b|no\.", re.I)]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns' matches as (kind, start, end), by kind and start; those that fail a check are dropped."""
    spans = []
    free = 0  # where the next address may begin
    for match in DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        if start < at:
            spans.append((0, start, match.end()))
            free = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def describe(text: str, start: int, end: int) -> tuple[str, list[int]]:
    """A mention's key, equal for the same data in another form, and the features that hold for it."""
    mention = text[start:end]
    before = text[max(0, start - 24):start]
    cues = [9 + i for i, cue in enumerate(CUES) if cue.search(before)]
    if "@" in mention:
        return mention.lower(), [0 if "." in mention.rpartition("@")[2] else 1, *cues]
    digits = re.sub("[^0-9]", "", mention)
    if mention.count(".") == 3 and len(digits) <= 12 and "(" not in mention:
        fits = all(int(part) <= 255 for part in mention.split(".") if part.isdigit())
        return mention, [2 if fits else 3, *cues]
    if len(digits) >= 13:
        return digits, [4 if len(digits) >= 16 and passes_luhn(digits) else 5, *cues]
    form = 6 if mention[0] == "+" else 7 if not mention.isdigit() else 8
    return digits[-10:], [form, *cues]


N_FEATURES, N_LABELS, NONE = 14, 5, 4


class SkipChainField:
    """Weights of a conditional random field over the mentions of documents."""

    def __init__(self) -> None:
        self.own = np.zeros((N_FEATURES, N_LABELS))  # of a feature and a label
        self.near = np.zeros((N_LABELS, N_LABELS))  # of the labels of neighbours in the text
        self.same = np.eye(N_LABELS)  # of the labels of mentions with one key

    def marginals(self, features: np.ndarray, fixed: np.ndarray, edges: np.ndarray, skip: np.ndarray,
                  rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of nodes and of edges after loopy message passing.

        ``fixed`` holds a known label or -1; ``edges`` pairs of nodes; ``skip`` marks those by key.
        """
        node = features @ self.own
        known = np.flatnonzero(fixed >= 0)
        node[known] = -30.0
        node[known, fixed[known]] = 0.0
        pair = np.where(skip[:, None, None], self.same, self.near)
        source, target = np.concatenate([edges, edges[:, ::-1]]).T.reshape(2, -1)
        both = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), N_LABELS))
        for _ in range(rounds if len(edges) else 0):
            belief = node.copy()
            np.add.at(belief, target, sent)
            message = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + both, axis=1)
            sent = 0.5 * sent + 0.5 * (message - message.max(axis=1, keepdims=True))
        belief = node.copy()
        np.add.at(belief, target, sent)
        joint = ((belief[source] - sent[back])[:, :, None] + (belief[target] - sent)[:, None, :] + both)[:len(edges)]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True), joint / joint.sum(axis=(1, 2), keepdims=True)

    def fit(self, graph: tuple[np.ndarray, ...], labels: np.ndarray, steps: int = 150, rate: float = 4.0) -> None:
        """Raise the labels' likelihood: observed minus expected counts, with a small pull to zero."""
        features, fixed, edges, skip = graph
        n = len(labels)
        seen = np.eye(N_LABELS)[labels]
        seen_pairs = seen[edges[:, 0]][:, :, None] * seen[edges[:, 1]][:, None, :]
        for _ in range(steps):
            node, pair = self.marginals(features, fixed, edges, skip, rounds=6)
            self.own += rate * (features.T @ (seen - node) / n - 0.001 * self.own)
            gap = (seen_pairs - pair) / n
            self.near += rate * (gap[~skip].sum(axis=0) - 0.001 * self.near)
            self.same += rate * (gap[skip].sum(axis=0) - 0.001 * self.same)


def graph_of(texts: list[tuple[str, list[tuple[int, int, int]]]]) -> tuple[tuple[np.ndarray, ...], list[tuple]]:
    """The nodes and edges of several documents; each node comes with its document, start and end.

    Every node has at most two neighbours and two links by key, so repeated data costs no more
    than other data.
    """
    nodes, features, fixed, edges, skip = [], [], [], [], []
    for doc, (text, spans) in enumerate(texts):
        last: dict[str, int] = {}
        found = sorted([(s, e, kind) for kind, s, e in spans])
        reach = i = 0
        first = len(nodes)
        for match in MENTION.finditer(text):
            start, end = match.span()
            while i < len(found) and found[i][1] <= start:
                i += 1
            label = next((k for s, e, k in takewhile(lambda f: f[0] < end, found[i:]) if e > start), -1)
            key, active = describe(text, start, end)
            here = len(nodes)
            nodes.append((doc, start, end))
            features.append([float(f in active) for f in range(N_FEATURES)])
            fixed.append(label)
            if here > first and start - reach <= 80:
                edges.append((here - 1, here))
                skip.append(False)
            if key in last:
                edges.append((last[key], here))
                skip.append(True)
            last[key], reach = here, end
    graph = (np.array(features).reshape(-1, N_FEATURES), np.array(fixed, np.int64),
             np.array(edges, np.int64).reshape(-1, 2), np.array(skip, bool))
    return graph, nodes


def generated_notes(count: int, seed: int = 7) -> tuple[list[str], list[dict[str, int]]]:
    """Notes with invented contact data in several forms, and the kind of each mention."""
    draw = random.Random(seed)

    def number(length: int) -> str:
        return "".join(draw.choices("0123456789", k=length))

    def card() -> str:
        body = number(15)
        return next(body + d for d in "0123456789" if passes_luhn(body + d))

    notes, truths = [], []
    for _ in range(count):
        parts, truth = [], {}
        for _ in range(draw.randint(1, 5)):
            kind = draw.choice([0, 1, 2, 3, 3, NONE, NONE, NONE])
            area, middle, end = number(3), number(3), number(4)
            forms = [
                [f"ann{number(2)}@mail.example.com", f"ann{number(2)}@mailhost"],
                [".".join(str(draw.randint(0, 255)) for _ in range(4))],
                [card()],
                [f"+1 ({area}) {middle}-{end}", f"({area}) {middle}-{end}", f"{area}-{middle}-{end}"],
                [number(draw.choice([10, 11, 12, 14, 16])), f"{area}-{middle}-{end}"],
            ][kind]
            cue = draw.choice([["mail", "contact"], ["server", "ip"], ["card", "paid with"], ["call", "phone"],
                               ["order", "part", "ref"]][kind] + ["and", "with"])
            for form in draw.sample(forms, draw.randint(1, len(forms))) if kind != NONE else [draw.choice(forms)]:
                for _ in range(draw.choice([1, 1, 2])):
                    parts.append(f"{cue} {form}")
                    truth[form] = kind
        draw.shuffle(parts)
        notes.append(f"{' so it was said before that day and then '.join(parts)}.")
        truths.append(truth)
    return notes, truths


@functools.cache
def trained_field(notes: int = 400) -> SkipChainField:
    """The field as learnt from generated notes; patterns are evidence in only half of them."""
    texts, truths = generated_notes(notes)
    graph, nodes = graph_of([(t, pattern_spans(t) if i % 2 else []) for i, t in enumerate(texts)])
    labels = np.array([truths[doc].get(texts[doc][start:end], NONE) for doc, start, end in nodes])
    model = SkipChainField()
    model.fit(graph, np.where(graph[1] >= 0, graph[1], labels))
    return model


def all_spans(texts: list[str], model: SkipChainField, least: float) -> list[tuple[list, list]]:
    """For each text the patterns' spans, and these with what the field adds."""
    base = [pattern_spans(t) if re.search("[0-9@]", t) else [] for t in texts]
    spans = [list(b) for b in base]
    graph, nodes = graph_of([(t, b) for t, b in zip(texts, base, strict=True)])
    if nodes:
        chances, _ = model.marginals(*graph)
        label, sure = chances.argmax(axis=1), chances.max(axis=1) >= least
        for i in np.flatnonzero((label != NONE) & sure & (graph[1] < 0)):
            doc, start, end = nodes[i]
            spans[doc].append((int(label[i]), start, end))
    return [(b, sorted(s)) for b, s in zip(base, spans, strict=True)]


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(df: DataFrame, text: str = "text", least: float = 0.9, keep_text: bool = True) -> DataFrame:
    """``df`` with ``base_spans``, ``spans`` (kind, start, end; by kind and start) and ``redacted`` text.

    ``base_spans`` are the patterns' matches. ``spans`` adds mentions to which the field gives a
    kind with a probability of at least ``least``.
    """
    model = trained_field()

    def rows(spans: list) -> list[dict]:
        return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in batch.to_pylist()]
        found = all_spans(texts, model, least)
        return [pa.array([rows(b) for b, _ in found], span_type), pa.array([rows(s) for _, s in found], span_type),
                pa.array([redacted(t, s) for t, (_, s) in zip(texts, found, strict=True)], pa.string())]

    return with_arrow_columns(df, text, f"base_spans {SPAN_TYPE}, spans {SPAN_TYPE}, redacted string", compute,
                              keep_input=keep_text)


def spans_text(spans: str) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the number of pattern matches of each kind, their digest, and all spans."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, keep_text=False)

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(spans_text("base_spans"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
