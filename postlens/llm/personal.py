"""Personal data in texts: plain patterns, and a trained tagger that adds what they miss.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers. A character
tagger (``tagger``) is trained on labelled spans and adds spans in other notations; it never
removes or changes a span of the patterns. Every kind holds a digit or an at sign, so the tagger
reads the text around those.

Defined results for odd rows: null and empty texts have no spans; repeated rows each have their
own; without labelled spans to learn from, only the patterns apply.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tagger import LENGTH, MARGIN, STRIDE, Tagger, encode, windows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, position in KINDS, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind keep long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
DIGIT = re.compile(r"[0-9]")
#: What a span added by the tagger must hold, per kind.
EVIDENCE = (re.compile(r"\w@\w"), re.compile(r"(?:[0-9]+\D+){3}[0-9]"),
            re.compile(r"(?:[0-9]\D*){13}"), re.compile(r"(?:[0-9]\D*){7}"))


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """An address reaches back from its at sign over all characters of a local part."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, 0, m.end()
            free = m.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, leftmost and not overlapping within a kind, in order."""
    spans = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def training_windows(texts: list[str], labelled: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and at signs, with a tag per character (0: none, else kind + 1)."""
    xs, ys = [], []
    for text, spans in zip(texts, labelled, strict=True):
        places = np.array([m.start() for m in TRIGGER.finditer(text)], np.int64)
        if not len(places):
            continue
        tags = np.zeros(len(text) + LENGTH + MARGIN, np.int64)
        for start, kind, end in spans:
            tags[MARGIN + start:MARGIN + end] = kind + 1
        starts = np.unique(places // STRIDE) * STRIDE
        xs.append(windows(encode(text), starts))
        ys.append(tags[starts[:, None] + np.arange(LENGTH)])
    if not xs:
        return np.empty((0, LENGTH), np.int64), np.empty((0, LENGTH), np.int64)
    return np.concatenate(xs), np.concatenate(ys)


def fit_tagger(docs: DataFrame, texts: int = 600) -> Tagger | None:
    """Train on the spans that the patterns label in at most ``texts`` different texts.

    The texts are those with a digit or at sign whose hashes come first.
    """
    sample = (docs.where(F.col("text").rlike("[0-9@]")).select("text").distinct()
              .orderBy(F.xxhash64("text")).limit(texts).toPandas()["text"].tolist())
    x, y = training_windows(sample, [pattern_spans(t) for t in sample])
    if not y.any():
        return None
    return Tagger(len(KINDS) + 1).fit(x, y)


def _shared_tagger(docs: DataFrame):
    """A function that gives every task the tagger fitted on ``docs``, or None without one."""
    tagger = fit_tagger(docs)
    weights = docs.sparkSession.sparkContext.broadcast(tagger and tagger.p)
    return lambda: weights.value and Tagger(len(KINDS) + 1, weights=weights.value)


def _added(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Runs of a tag that hold their kind's evidence and touch no known span."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        kind = int(tags[start]) - 1
        if kind < 0:
            continue
        part = text[start:end]
        start, end = end - len(part.lstrip()), start + len(part.rstrip())
        if EVIDENCE[kind].search(part) and all(end <= a or b <= start for a, _, b in known):
            found.append((start, kind, end))
    return found


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """(spans of the patterns, all spans) per text."""
    base = [pattern_spans(t) for t in texts]
    read = [i for i, t in enumerate(texts) if tagger and TRIGGER.search(t)]
    result = [(spans, spans) for spans in base]
    if read:
        places = [np.array([m.start() for m in TRIGGER.finditer(texts[i])]) for i in read]
        for i, tags in zip(read, tagger.tag([texts[i] for i in read], places), strict=True):
            result[i] = base[i], sorted(base[i] + _added(texts[i], tags, base[i]))
    return result


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _slices(texts: pd.Series, rows: int = 500) -> Iterator[list[str]]:
    for i in range(0, len(texts), rows):
        yield [t if isinstance(t, str) else "" for t in texts.iloc[i:i + rows]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of the patterns' spans per kind, their digest, and all spans as text."""
    tagger = _shared_tagger(docs)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                  "spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for part in _slices(texts):
                for base, spans in find_spans(part, tagger()):
                    kinds = [kind for _, kind, _ in base]
                    digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                    rows.append((*map(kinds.count, range(4)), digest, _listed(spans)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone",
                                              "base_sha256", "spans"])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other columns stay."""
    tagger = _shared_tagger(docs)

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            clean = [redact(t, spans) for part in _slices(texts)
                     for t, (_, spans) in zip(part, find_spans(part, tagger()), strict=True)]
            yield pd.Series(clean, dtype=object).where(texts.reset_index(drop=True).notna(), None)

    return docs.withColumn("text", redacted("text"))
