"""Secrets in texts: known assignments and keys, and strings that look alike.

Three patterns find credentials whose surroundings or prefix give them away.
Their values are labelled examples: from a bounded sample of each kind, a
probabilistic automaton of the kind's format is inferred by merging the states
of a prefix tree whose continuations are statistically compatible. Another one
learns what plain text looks like, from stretches without any string that could
be a secret. A long string outside the patterns is a secret if an automaton of
credentials explains any stretch of it much better, so a path or query string
around a token does not hide it. Paths and links read like plain text, as all
punctuation counts as one symbol.

Offsets count code points; ends are exclusive. Null texts count as empty. Rows
are handled one by one, whatever their ids. Without labelled examples only the
patterns count.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read, stage

SAMPLE = 400  # labelled strings of each kind that an automaton is inferred from
KINDS = ["assign", "access", "hex", "format"]
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_SYMBOLS = [("0123456789", "9"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")]
_CLASS = defaultdict(lambda: "-", {ord(c): to for letters, to in _SYMBOLS for c in letters})
_END = "$"
_LONGEST = 64  # characters of an example that are learned
_SHORTEST = 20  # characters of a stretch that can be a secret
_MARGIN = 0.5  # nats a character by which a credential format must win

Span = tuple[str, int, int, str]


def known_spans(text: str) -> list[Span]:
    """Kind, start, end and value of what the patterns find, by start and kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, m.start(), m.end(), m[0]) for kind, p in (("access", _ACCESS), ("hex", _HEX)) for m in p.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_candidates(text: str, known: list[Span]) -> list[Span]:
    """Long strings with letters and digits that no known span touches. ``known``
    is sorted by start, as the strings are, so each span is looked at once."""
    found, k, covered = [], 0, 0
    for m in _OTHER.finditer(text):
        while k < len(known) and known[k][1] < m.end():
            covered = max(covered, known[k][2])
            k += 1
        if covered <= m.start() and re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0]):
            found.append(("format", m.start(), m.end(), m[0]))
    return found


def plain_stretch(text: str, taken: list[Span]) -> list[Span]:
    """The first ``_LONGEST`` characters, from a word on, of the longest piece
    of text between the spans ``taken``; none if there are no words."""
    edges = [0, *(x for s in sorted(taken, key=lambda s: s[1]) for x in s[1:3]), len(text)]
    start, end = max(zip(edges[::2], edges[1::2], strict=True), key=lambda p: p[1] - p[0])
    word = re.compile(r"[A-Za-z0-9]").search(text, start, max(start, end))
    if not word:
        return []
    end = min(end, word.start() + _LONGEST)
    return [("plain", word.start(), end, text[word.start() : end])]


class Automaton:
    """A probabilistic automaton over character classes.

    States of the prefix tree of ``examples`` are taken breadth first. Each is
    merged into the first settled state with compatible frequencies (Hoeffding
    bound at level ``alpha``), here and along all common continuations."""

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self._seen: list[dict[str, int]] = [defaultdict(int)]
        self._next: list[dict[str, int]] = [{}]
        self._step: dict[tuple[int, str], tuple[float, int]] = {}
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            for symbol in example.translate(_CLASS)[:_LONGEST]:
                self._seen[state][symbol] += 1
                if symbol not in self._next[state]:
                    self._next[state][symbol] = len(self._next)
                    self._next.append({})
                    self._seen.append(defaultdict(int))
                state = self._next[state][symbol]
            self._seen[state][_END] += 1
        settled, waiting = [0], [(0, s) for s in sorted(self._next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self._next[parent][symbol]
            if state in settled:
                continue
            into = next((s for s in settled if self._compatible(s, state)), None)
            if into is None:
                settled.append(state)
                waiting += [(state, s) for s in sorted(self._next[state])]
            else:
                self._next[parent][symbol] = into
                self._fold(into, state)
                waiting += [(s, x) for s in settled for x in sorted(self._next[s]) if self._next[s][x] not in settled and (s, x) not in waiting]

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self._seen[a].values()), sum(self._seen[b].values())
            if not n or not m:
                continue
            limit = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self._seen[a][s] / n - self._seen[b][s] / m) > limit for s in {*self._seen[a], *self._seen[b]}):
                return False
            pairs += [(self._next[a][s], t) for s, t in self._next[b].items() if s in self._next[a] and self._next[a][s] != t]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, n in self._seen[state].items():
                self._seen[into][symbol] += n
            for symbol, below in self._next[state].items():
                if symbol in self._next[into]:
                    pairs.append((self._next[into][symbol], below))
                else:
                    self._next[into][symbol] = below

    def steps(self, text: str) -> np.ndarray:
        """Log-likelihood of each character; unseen steps are rare, not
        impossible, and lead back to the start."""
        state, found = 0, []
        for symbol in text.translate(_CLASS):
            if (state, symbol) not in self._step:
                seen = self._seen[state]
                self._step[state, symbol] = math.log((seen.get(symbol, 0) + 0.1) / (sum(seen.values()) + 0.7)), self._next[state].get(symbol, 0)
            value, state = self._step[state, symbol]
            found.append(value)
        return np.array(found)

    def strange(self, text: str) -> np.ndarray:
        """Whether each character is a step that no example took."""
        state, found = 0, []
        for symbol in text.translate(_CLASS):
            found.append(not self._seen[state].get(symbol))
            state = self._next[state].get(symbol, 0)
        return np.array(found, dtype=bool)

    def score(self, text: str) -> float:
        """Mean log-likelihood of the characters."""
        return float(self.steps(text).sum()) / max(1, len(text))


Model = dict[str, Automaton]


def looks_secret(value: str, model: Model) -> bool:
    """Whether a credential format explains a stretch of ``value`` better than
    plain text does. No step of the stretch may be new to the format, or digits
    of dates would make up for the words between them."""
    plain = model["plain"].steps(value) if "plain" in model else np.full(len(value), -math.log(len(_SYMBOLS) + 2))
    for kind, automaton in model.items():
        if kind != "plain":
            each = automaton.steps(value) - plain - _MARGIN
            each[automaton.strange(value)] = -20.0 * len(value)
            gain = np.concatenate(([0.0], np.cumsum(each)))
            if (gain[_SHORTEST:] > np.minimum.accumulate(gain)[: max(0, len(gain) - _SHORTEST)]).any():
                return True
    return False


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            known = known_spans(text or "")
            spans = known + other_candidates(text or "", known)
            found.append([dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in spans + plain_stretch(text or "", spans)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], ["doc_id", "found"])


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: known spans, and other strings of kind ``format``
    that are yet to be judged, and a stretch of kind ``plain``."""
    schema = "doc_id long, found array<struct<kind string, start long, end long, value string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, schema)


def learn_formats(found: DataFrame) -> Model:
    """Infer the automata from ``candidates``: at most ``SAMPLE`` distinct values
    of each kind, taken by hash."""
    values = found.select(F.explode("found").alias("s")).select("s.kind", "s.value").distinct()
    model = {}
    for kind in [*KINDS[:3], "plain"]:
        some = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()
        if some:
            model[kind] = Automaton([r.value for r in some])
    return model


def _judge(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[s for s in row if s["kind"] in KINDS[:3] or s["kind"] == "format" and looks_secret(s["value"], model)] for row in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, _FOUND)], ["doc_id", "found"])

    return run


def _redact(model: Model, mark: str):
    def clean(text: str | None) -> str | None:
        known = known_spans(text or "")
        spans = known + [s for s in other_candidates(text or "", known) if looks_secret(s[3], model)]
        if not spans:
            return text
        pieces, at = [], 0
        for _, start, end, _ in sorted(spans, key=lambda s: s[1]):
            if start >= at:
                pieces += [text[at:start], mark]
            at = max(at, end)
        return "".join(pieces) + text[at:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return run


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``."""
    model = learn_formats(stage(candidates(docs), "secrets"))
    return docs.mapInArrow(_redact(model, mark), docs.schema)


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in each of ``documents``."""
    found = stage(candidates(read(spark, base, "documents")), "secrets")
    judged = found.mapInArrow(_judge(learn_formats(found)), found.schema)
    return judged.select("doc_id", F.array_sort(F.transform("found", _by_place)).alias("spans")).select(
        "doc_id",
        *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_places(F.filter("spans", lambda s: s["kind"] != "format")).cast("binary"), 256).alias("base_sha256"),
        _places(F.col("spans")).alias("spans"),
    )


def _by_place(span: Column) -> Column:
    """Fields in the order that spans are listed by."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    return F.struct(span["start"].alias("start"), rank.alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
