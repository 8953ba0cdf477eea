"""Secrets in texts: fixed credential forms, and strings that look random.

The fixed forms are regular expressions. Beyond them, candidate strings are cut
into runs of one character class, and a window slides over each run. Its
Shannon entropy is kept up by counts: one character enters, one leaves. A
candidate is reported where a window reaches the threshold of its class, unless
the allow-list knows the parts that hold the window as harmless.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import key_schema, keyed_text, text_slices

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")

# Strings that entropy is measured on.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, the window length measured over it and the entropy in bits a character that counts as random."""

    name: str
    run: re.Pattern
    window: int
    threshold: float


# A window of n characters reaches log2(n) bits at most.
CLASSES = (
    CharacterClass("hex", re.compile(r"[0-9a-fA-F]{20,}"), 20, 3.0),
    CharacterClass("alphanumeric", re.compile(r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,}"), 20, 3.6),
    CharacterClass("base64", re.compile(r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
)

UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Published digests, in hex or base64, each as long as its kind is.
DIGEST = "(?i:sha)(?:" + "|".join(
    f"{name}-(?:[0-9a-fA-F]{{{bits // 4}}}|[A-Za-z0-9+/_-]{{{-(-bits // 6)}}}={{0,2}})"
    for name, bits in ((1, 160), (256, 256), (384, 384), (512, 512))) + ")"

# What separators cut a candidate into; UUIDs and digests stay whole.
PART = re.compile(f"(?:{UUID}|{DIGEST})(?![A-Za-z0-9+])|[A-Za-z0-9+]+")

# A word of a path or name, perhaps numbered: billing, userProfile, HTTP, v2, page10, 20240131.
NAME = "(?:[A-Za-z][a-z]*(?:[A-Z][a-z]{2,})*[0-9]{0,6}|[A-Z]+[0-9]{0,6}|[A-Za-z]{0,3}[0-9]{1,8})"

# Parts that look random and are no secrets: UUIDs, paths of words, and names or numbers of published things.
ALLOWED = (UUID, DIGEST, f"{NAME}(?:[+/_=-]+{NAME})*", r"[0-9]+", r"(?i:.*(example|placeholder|dummy|xxxx).*)")


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Shannon entropy in bits of every `window` consecutive characters."""
    counts: dict[str, int] = {}
    part = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    total = 0.0  # sum of n log2 n over the characters of the window
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += part[n + 1] - part[n]
        if i >= window:
            n = counts[text[i - window]]
            counts[text[i - window]] = n - 1
            total += part[n - 1] - part[n]
        if i >= window - 1:
            yield log2(window) - total / window


@dataclass(frozen=True)
class SecretScanner:
    """Finds (start, kind, end) spans in code points, end exclusive."""

    classes: tuple[CharacterClass, ...] = CLASSES
    allowed: tuple[str, ...] = ALLOWED
    _allow: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "_allow", re.compile("|".join(f"(?:{a})" for a in self.allowed) or r"(?!)"))

    def fixed_forms(self, text: str) -> list[tuple[int, int, int]]:
        """Assignments, access keys and hex keys, leftmost and without overlap within a kind."""
        spans = []
        if "=" in text or ":" in text:
            spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        if "AKIA" in text:
            spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
        return spans + [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]

    def random_strings(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """Candidates from `start` to `end` with a window that reaches the threshold of its class and isn't allowed."""
        spans = []
        for m in CANDIDATE.finditer(text, start, end):
            windows = ((run.start() + i, run.start() + i + c.window) for c in self.classes
                       for run in c.run.finditer(m[0])
                       for i, e in enumerate(window_entropies(run[0], c.window)) if e >= c.threshold)
            if not self.all_allowed(m[0], windows):
                spans.append((m.start(), 3, m.end()))
        return spans

    def all_allowed(self, text: str, windows: Iterator[tuple[int, int]]) -> bool:
        """Whether the allow-list knows, for each window, the parts of `text` from its first to its last character."""
        parts, last = [], None
        for start, end in windows:
            parts = parts or [p.span() for p in PART.finditer(text)]
            first = bisect_right(parts, start, key=lambda p: p[1])
            final = bisect_left(parts, end, key=lambda p: p[0])
            if (first, final) != last and not self._allow.fullmatch(text, parts[first][0], parts[final - 1][1]):
                return False
            last = first, final
        return True

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """All spans, by start and then kind; random strings are looked for in what the fixed forms leave uncovered."""
        fixed = self.fixed_forms(text)
        extra, at = [], 0
        for start, _, end in sorted(fixed):
            extra += self.random_strings(text, at, max(at, start))
            at = max(at, end)
        return sorted(fixed + extra + self.random_strings(text, at, len(text)))


SPANS = "ARRAY<STRUCT<start: INT, kind: STRING, end: INT>>"


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 scanner: SecretScanner = SecretScanner()) -> DataFrame:
    """key and `secrets`, the spans found in each whole text (null or clean: no spans).

    One row per input row, repeated rows included; other columns are ignored.
    """
    keyed = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        for part in text_slices(batches):
            spans = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in scanner.scan(t)]
                     for t in part.column("text").to_pylist()]
            yield pa.record_batch({"key": part.column("key"), "secrets": pa.array(spans, kind)})

    return keyed.mapInArrow(run, key_schema(keyed, f"secrets {SPANS}")).withColumnRenamed("key", key)


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]",
                   scanner: SecretScanner = SecretScanner()) -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; null texts stay null, other columns stay as they are."""
    place = docs.columns.index(text)

    def cleaned(value: str | None) -> str | None:
        if value is None:
            return None
        parts, at = [], 0
        for start, _, end in scanner.scan(value):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join(parts) + value[at:] if at else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            values = pa.array(map(cleaned, part.column(place).to_pylist()), pa.string())
            yield part.set_column(place, part.schema.field(place), values)

    return docs.mapInArrow(run, docs.schema)


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per fixed form, a digest of the fixed spans and all spans as text (kind:start:end, comma-joined)."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "entropy")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), counts[3])
