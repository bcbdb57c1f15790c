"""Finds personal data and credentials in texts: fixed patterns first, then a semi-Markov model.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A
semi-Markov conditional random field then looks at what the patterns leave.  It scores
whole candidate spans, not single words: the shape of the span, its digits and their
checksum, the marks around it and the word before it.  Dynamic programming over spans of
bounded length chooses boundaries and kinds together.  The model learns from a sample of
the corpus in which the patterns and a rule for assigned keys mark the spans; it also sees
each phone number without its country code, so that it finds what the patterns miss.

Spans are ``kind, start, end`` in characters, the end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

KINDS = ("email", "ip", "card", "phone", "key")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
KEY = re.compile(r"(?i)(?:key|token|secret|password)[\"']? ?[=:] ?[\"']?([A-Za-z0-9]{16,128})(?![A-Za-z0-9])")

MARK = re.compile(r"[0-9@]+")
UNIT = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
SHAPE = str.maketrans({**dict.fromkeys("0123456789", "9"), **{chr(c): "a" for c in range(97, 123)},
                       **{chr(c): "A" for c in range(65, 91)}})
REPEATS = re.compile(r"(.)\1+")
MOST_UNITS, MOST_CHARS, MOST_GAPS = 16, 128, 4  # of a span that the model may choose
FEATURES = 1 << 12
# Forms of numbers that identify nobody, made up for the model to learn from; 0 stands for any digit.
HARMLESS = (
    "on 2000-00-00 00:00:00 at", "by 00-00-2000.", "00.00.2000 00:00", "2000-2000 and 0000-0000", "ISBN 978-0-00-000000-0,",
    "of 00000000 rows", "0000000000 in total", "00 000 000 people", "$0,000,000.00 for", "version 0.00.000-00", "id 0000000000000000 of",
    "00000 00000 00000", "0000 000 000 0000", "00 000 000 000 000 000 00 000", "000 00 000 000 000 00 000 000", "0000 00000 0000 0000 00 0000",
)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start; those of different kinds may overlap."""
    if not MARK.search(text):
        return []
    found = list(_emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if len(match[0]) >= 13:
            digits = NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


@dataclass(frozen=True)
class Candidate:
    """A span from unit ``first`` up to ``last`` of its group, its place in the text, and its features."""

    first: int
    last: int
    start: int
    end: int
    features: np.ndarray


def _digits_size(n: int) -> str:
    return str(n) if n < 20 else "many"


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """Hashed features of a whole span and of what surrounds it."""
    span = text[start:end]
    digits = NOT_DIGIT.sub("", span)
    shape = REPEATS.sub(r"\1", span.translate(SHAPE))
    mixed = "A" in shape or "a" in shape
    before, after = text[max(0, start - 24):start], text[end:end + 1]
    word = UNIT.findall(before)[-3:]
    named = next((unit.lower() for unit in reversed(word) if unit[0].isalnum()), "")
    found = [
        "any", "shape " + (shape[:24] if len(shape) < 24 or "@" in shape else "long"), f"digits {_digits_size(len(digits))}",
        f"length {min(len(span) // 8, 8)} {mixed}", f"word {named}", f"before {before[-1:].translate(SHAPE)}",
        f"after {after.translate(SHAPE)}", f"email {'@' in span}",
    ]
    if not mixed:
        found.append(f"card {13 <= len(digits) <= 19 and '.' not in span and passes_luhn(digits)}")
        parts = span.split(".")
        found.append(f"parts {len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)}")
    elif "@" not in span:
        found.append(f"changes {min(len(re.findall('[a-zA-Z](?=[0-9])', span)), 4)}")
    return np.array([zlib.crc32(name.encode()) % FEATURES for name in found])


def _spans_from(text: str, units: list[tuple[int, int]], first: int) -> Iterator[int]:
    """Last units of the spans beginning at ``first`` that may be personal data."""
    start = units[first][0]
    if not (text[start].isalnum() or text[start] in "+("):
        return
    digits = letters = at = spaces = dots = 0
    for last in range(first, min(first + MOST_UNITS, len(units))):
        begin, end = units[last]
        if end - start > MOST_CHARS:
            return
        if last > first and begin > units[last - 1][1]:
            if begin > units[last - 1][1] + 1 or text[begin - 1] != " ":
                return
            spaces += 1
            if spaces > MOST_GAPS:
                return
        unit = text[begin:end]
        if not unit.isascii() or (spaces and (letters or at)):
            return
        if not unit[0].isalnum():
            at += unit == "@"
            dots += unit == "." and at > 0
            if unit not in "@._%+-()":
                return
            continue
        own = sum(map(unit.count, "0123456789"))
        digits, letters = digits + own, letters + len(unit) - own
        if spaces and letters:
            return
        if (at == 1 and dots) or (not letters and digits >= 7 and not at) or (letters and digits and not at and end - start >= 16):
            yield last


def _amid_numbers(text: str, start: int, end: int) -> bool:
    """Whether further numbers stand on both sides of a span, as in a table."""
    return (text[start - 2:start - 1].isdigit() and text[start - 1] == " "
            and text[end:end + 1] == " " and text[end + 1:end + 2].isdigit())


def candidate_groups(text: str, taken: list[Span]) -> Iterator[tuple[int, list[Candidate]]]:
    """Groups of overlapping candidates with the number of units each covers; groups do not touch.

    Spans that overlap one in ``taken`` or stand in a row of numbers are no candidates.
    """
    taken = sorted((start, end) for _, start, end in taken)
    edge = place = 0
    for mark in MARK.finditer(text):
        if mark.end() <= edge:
            continue
        # From here to the end of the region, further marks are no more than a span apart.
        begin, edge = max(edge, mark.start() - MOST_CHARS), mark.end()
        while (further := MARK.search(text, edge, edge + MOST_CHARS)) is not None:
            edge = further.end()
        stop = min(len(text), edge + MOST_CHARS)
        while begin and text[begin - 1].isalnum() and text[begin].isalnum():
            begin += 1
        units = [match.span() for match in UNIT.finditer(text, begin, stop)]
        group: list[Candidate] = []
        covered = 0
        for first in range(len(units)):
            start = units[first][0]
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            limit = taken[place][0] if place < len(taken) else len(text)
            if start >= limit:
                continue
            if group and first > covered:
                yield covered + 1 - group[0].first, _shifted(group)
                group = []
            for last in _spans_from(text, units, first):
                if units[last][1] > limit:
                    break
                if _amid_numbers(text, start, units[last][1]):
                    continue
                group.append(Candidate(first, last + 1, start, units[last][1], span_features(text, start, units[last][1])))
                covered = max(covered, last) if len(group) > 1 else last
        if group:
            yield covered + 1 - group[0].first, _shifted(group)


def _shifted(group: list[Candidate]) -> list[Candidate]:
    zero = group[0].first
    return [Candidate(c.first - zero, c.last - zero, c.start, c.end, c.features) for c in group]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


@dataclass
class SpanModel:
    """Weights of each feature and kind, and of each kind following another; kind 0 is no personal data."""

    weights: np.ndarray
    follows: np.ndarray

    def best(self, units: int, group: list[Candidate]) -> list[Span]:
        """The most probable spans of a group."""
        scores = np.full((units + 1, len(KINDS) + 1), -np.inf)
        scores[0, 0] = 0
        came: dict[tuple[int, int], tuple[int, int, Candidate | None]] = {}
        ending: dict[int, list[Candidate]] = {}
        for candidate in group:
            ending.setdefault(candidate.last, []).append(candidate)
        for end in range(1, units + 1):
            for first, candidate in [(end - 1, None)] + [(c.first, c) for c in ending.get(end, [])]:
                into = scores[first][:, None] + self.follows
                own = into.max(axis=0)
                if candidate is None:
                    own[1:] = -np.inf
                else:
                    own[0] = -np.inf
                    own[1:] += self.weights[candidate.features].sum(axis=0)
                for kind in np.flatnonzero(own > scores[end]).tolist():
                    scores[end, kind] = own[kind]
                    came[end, kind] = first, int(into[:, kind].argmax()), candidate
        found, end, kind = [], units, int((scores[units] + self.follows[:, 0]).argmax())
        while end:
            first, before, candidate = came[end, kind]
            if candidate is not None:
                found.append((KINDS[kind - 1], candidate.start, candidate.end))
            end, kind = first, before
        return found

    def learn(self, units: int, group: list[Candidate], gold: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log probability of the marked spans, per candidate and for ``follows``."""
        own = np.stack([self.weights[c.features].sum(axis=0) for c in group])
        starting: dict[int, list[int]] = {}
        for i, candidate in enumerate(group):
            starting.setdefault(candidate.first, []).append(i)
        after = np.full((units + 1, len(KINDS) + 1), -np.inf)
        after[units] = self.follows[:, 0]
        for at in range(units - 1, -1, -1):
            ways = [self.follows[:, :1] + after[at + 1, 0]]
            ways += [self.follows[:, 1:] + own[i] + after[group[i].last, 1:] for i in starting.get(at, [])]
            after[at] = _log_sum(np.concatenate(ways, axis=1), 1)
        before = np.full((units + 1, len(KINDS) + 1), -1e30)
        before[0, 0] = 0
        total = after[0, 0]
        expected, chains = np.zeros_like(own), np.zeros_like(self.follows)
        marked, kind, at = np.zeros_like(own), 0, 0
        while at < units:
            hit = next((i for i in starting.get(at, []) if (group[i].start, group[i].end) in gold), None)
            new = 0 if hit is None else gold[group[hit].start, group[hit].end]
            chains[kind, new] += 1
            if hit is not None:
                marked[hit, new - 1] = 1
            at, kind = (at + 1 if hit is None else group[hit].last), new
        chains[kind, 0] += 1
        for at in range(units):
            step = before[at][:, None] + self.follows
            into = _log_sum(step, 0)
            before[at + 1, 0] = np.logaddexp(before[at + 1, 0], into[0])
            chains[:, 0] -= np.exp(step[:, 0] + after[at + 1, 0] - total)
            for i in starting.get(at, []):
                last = group[i].last
                before[last, 1:] = np.logaddexp(before[last, 1:], into[1:] + own[i])
                expected[i] = np.exp(into[1:] + own[i] + after[last, 1:] - total)
                chains[:, 1:] -= np.exp(step[:, 1:] + own[i] + after[last, 1:] - total)
        chains[:, 0] -= np.exp(before[units] + self.follows[:, 0] - total)
        return marked - expected, chains


def marked_spans(text: str) -> list[Span]:
    """Spans to learn from: those of the patterns, and strings assigned to a name for a key."""
    return pattern_spans(text) + [("key", *match.span(1)) for match in KEY.finditer(text)]


def fit_span_model(texts: list[str], rounds: int = 8, rate: float = 0.5) -> SpanModel:
    """A model from texts whose spans the patterns mark, by gradient steps of falling size."""
    kinds = len(KINDS)
    model = SpanModel(np.zeros((FEATURES, kinds)), np.zeros((kinds + 1, kinds + 1)))
    model.weights[zlib.crc32(b"any") % FEATURES] = -2  # without examples, nothing is personal data
    examples = []
    random = np.random.default_rng(5)
    for form in HARMLESS * 20:
        text = re.sub("0", lambda _: str(random.integers(10)), form)
        found = {(start, end): KINDS.index(kind) + 1 for kind, start, end in pattern_spans(text)}
        examples += [(units, group, found) for units, group in candidate_groups(text, [])]
    for text in texts:
        for variant in dict.fromkeys([text, re.sub(r"\+[0-9]+ ?(?=\(?[0-9])", "", text)]):
            # What was a phone number stays one without its country code.
            kept = {(start, end): KINDS.index(kind) + 1 for kind, start, end in marked_spans(variant)}
            if variant != text:
                kept |= {match.span(): KINDS.index("phone") + 1
                         for match in re.finditer(r"\([0-9]{2,4}\) [0-9]{3,4}-[0-9]{3,4}(?![0-9])", variant)}
            examples += [(units, group, kept) for units, group in candidate_groups(variant, [])]
    weight_steps, chain_steps = np.full_like(model.weights, 1e-2), np.full_like(model.follows, 1e-2)
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(examples)):
            units, group, kept = examples[i]
            slopes, chains = model.learn(units, group, kept)
            places = np.concatenate([c.features for c in group])
            change = np.repeat(slopes, [len(c.features) for c in group], axis=0)
            used, inverse = np.unique(places, return_inverse=True)
            slope = np.zeros((len(used), kinds))
            np.add.at(slope, inverse, change)
            slope -= 1e-4 * model.weights[used]
            weight_steps[used] += slope**2
            model.weights[used] += rate * slope / np.sqrt(weight_steps[used])
            chain_steps += chains**2
            model.follows += rate * chains / np.sqrt(chain_steps)
    return model


def train_span_model(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_docs: int = 8_000,
    sample_texts: int = 1_500,
) -> SpanModel:
    """Fit a model to passages around digits and ``@`` in about ``sample_docs`` of the documents.

    Hashes choose the documents and, of their passages, at most ``sample_texts``; a passage
    has at most 400 characters.  A corpus without marked spans gives a model that finds nothing.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    every = max(1, docs.count() // sample_docs)
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                edge = 0
                for mark in MARK.finditer(text or ""):
                    if mark.start() >= edge:
                        edge = mark.end() + 200
                        found.append(text[max(0, mark.start() - 100):edge][:400])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    found = chosen.mapInArrow(passages, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(sample_texts)
    return fit_span_model([row.text for row in found.collect()])


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """All rows and columns with ``pattern_spans`` and ``spans``, each in order of ``KINDS`` and start.

    ``spans`` has those of the patterns and the ones that the model adds beside them.  A NULL
    or empty text has none.  Columns with the new names are replaced.
    """
    kept = docs.drop("pattern_spans", "spans")
    known = docs.sparkSession.sparkContext.broadcast(model)
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def rows_of(spans: list[Span]) -> list[dict]:
        ordered = sorted(spans, key=lambda span: (rank[span[0]], *span[1:]))
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in ordered]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, list] = ([], [])
            for text in batch[text_column].cast(pa.string()).to_pylist():
                base = pattern_spans(text or "")
                added = [span for units, group in candidate_groups(text or "", base) for span in known.value.best(units, group)]
                columns[0].append(rows_of(base))
                columns[1].append(rows_of(base + added))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(column, SPANS) for column in columns)],
                names=[*batch.schema.names, "pattern_spans", "spans"])

    added = from_arrow_schema(pa.schema([("pattern_spans", SPANS), ("spans", SPANS)]))
    return kept.mapInArrow(find, T.StructType([*kept.schema.fields, *added.fields]))
