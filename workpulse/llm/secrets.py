"""Secrets in texts: fixed patterns, and random-looking strings found by character models.

The patterns find assigned passwords and tokens, access keys and long hex
strings. Other secrets have no telling form but are random. Two character
Markov models, one of random strings and one of ordinary identifiers, tell
them apart: a string is a finding if the first explains it much better. What is
ordinary is learned from words that recur in several documents, never from
strings that could be secrets themselves.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.shared import read_table, stored, texts

KINDS = ("assign", "access", "hex", "random")
#: re.ASCII keeps the ignored case to the letters A to Z.
ASSIGN = re.compile(
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings that the models judge: 16 or more identifier characters.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
#: Documents that the models are trained on at most.
TRAINING_DOCUMENTS = 20_000
#: Words of running text, and the number of training documents from which one counts as ordinary.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{3,15}(?![A-Za-z0-9+/_=-])")
RECURRING = 3
#: Words inside an identifier, and the share of its letters that known words must make up.
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
KNOWN_SHARE = 0.8
#: Share of ordinary strings that the threshold must leave alone.
LEFT_ALONE = 0.999
#: Characters that credentials are drawn from: hex, Base32, letters and digits, and both forms of Base64.
ALPHABETS = tuple(
    string.digits + more
    for more in ("abcdef", string.ascii_uppercase, string.ascii_lowercase, *(string.ascii_letters + s for s in ("", "+/", "-_")))
)
#: Random examples drawn besides those found.
DRAWN = 6000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, in order; kinds may overlap each other."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def apart_from(spans: list[tuple[int, int, int]], text: str) -> Iterator[re.Match]:
    """Identifiers of a text that touch none of the sorted pattern matches, in one walk over both."""
    at, covered_to = 0, 0
    for match in IDENTIFIER.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            covered_to = max(covered_to, spans[at][2])
            at += 1
        if covered_to <= match.start():
            yield match


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio of each character pair, random over ordinary, and the mean that makes a finding."""

    ratios: np.ndarray
    threshold: float

    def score(self, value: str) -> float:
        """Mean log-likelihood ratio per character; the string must be ASCII."""
        codes = np.frombuffer(b"\x00" + value.encode("ascii"), dtype=np.uint8)
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def train_models(samples: list[tuple[str, bool]]) -> CharacterModels:
    """Fit both models on strings labelled random or not.

    Four of five samples give the smoothed pair counts. The threshold is the
    middle between the classes on the rest, or higher if ``LEFT_ALONE`` of the
    ordinary strings there need it, so a few odd samples cannot push it up.
    Without samples of both classes nothing is a finding.
    """
    counts = {True: np.full((128, 128), 0.05), False: np.full((128, 128), 0.05)}
    held: dict[bool, list[str]] = {True: [], False: []}
    for i, (value, is_random) in enumerate(samples):
        if i % 5 == 4:
            held[is_random].append(value)
        else:
            codes = np.frombuffer(b"\x00" + value.encode("ascii"), dtype=np.uint8)
            np.add.at(counts[is_random], (codes[:-1], codes[1:]), 1)
    log = {k: np.log(c / c.sum(axis=1, keepdims=True)) for k, c in counts.items()}
    models = CharacterModels(log[True] - log[False], 0.0)
    if not held[True] or not held[False]:
        return CharacterModels(models.ratios, float("inf"))
    ordinary, drawn = ([models.score(s) for s in held[k]] for k in (False, True))
    middle = (float(np.median(ordinary)) + float(np.median(drawn))) / 2
    return CharacterModels(models.ratios, max(middle, float(np.quantile(ordinary, LEFT_ALONE))))


def is_ordinary(value: str, words: set[str]) -> bool:
    """Whether a string has no letters, or nearly all of them in known words."""
    parts = PART.findall(value)
    return sum(len(p) for p in parts if p.lower() in words) >= KNOWN_SHARE * sum(map(len, parts))


def joined_words(words: list[str], draw: random.Random) -> list[str]:
    """Identifiers made of the given words in the usual styles, one per word."""
    out = []
    for word in words:
        parts = [word]
        while sum(map(len, parts)) < 16:
            parts.append(draw.choice(words))
        style = draw.choice(("", "_", "-", "/", "capitals", "constant"))
        if style == "capitals":
            out.append("".join(p.capitalize() for p in parts))
        elif style == "constant":
            out.append("_".join(parts).upper())
        else:
            out.append("/" * (style == "/") + style.join(parts))
    return out


def labelled_strings(documents: DataFrame) -> list[tuple[str, bool]]:
    """Training strings from at most ``TRAINING_DOCUMENTS`` documents, chosen by a hash of the id.

    The random examples are the values that the patterns find and strings drawn
    from the usual alphabets. The ordinary ones are made of words that recur in
    the texts: joined here, or found as long identifiers. Other identifiers may
    be secrets and are left out.
    """
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    chosen = texts(documents).join(F.broadcast(ids.distinct()), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for text in batch.column(1).to_pylist():
                found.update(("word", word) for word in {w.lower() for w in WORD.findall(text)})
                spans = base_spans(text)
                for start, kind, end in spans:
                    value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                    found["secret", value[:64]] += 1
                found.update(("identifier", m[0][:64]) for m in apart_from(spans, text))
            yield pa.RecordBatch.from_pylist(
                [{"kind": kind, "value": value, "documents": n} for (kind, value), n in found.items()],
                schema=pa.schema([("kind", pa.string()), ("value", pa.string()), ("documents", pa.int64())]),
            )

    counted = chosen.mapInArrow(run, "kind string, value string, documents long").groupBy("kind", "value")
    strings = stored(
        counted.agg(F.sum("documents").alias("documents")).where(f"kind != 'word' OR documents >= {RECURRING}"), "strings"
    )
    # So many strings of each kind at most, so the training set stays bounded.
    found = {
        kind: [
            r["value"]
            for r in strings.where(F.col("kind") == kind).orderBy(*order, F.xxhash64("value"), "value").limit(TRAINING_DOCUMENTS).collect()
        ]
        for kind, order in (("word", [F.desc("documents")]), ("secret", []), ("identifier", []))
    }
    words, draw = set(found["word"]), random.Random(7)
    ordinary = joined_words(found["word"], draw) + [s for s in found["identifier"] if is_ordinary(s, words)]
    drawn = ["".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=32)) for i in range(DRAWN)]
    return [(s, True) for s in found["secret"] + drawn] + [(s, False) for s in ordinary]


def all_spans(text: str, models: CharacterModels) -> list[tuple[int, int, int]]:
    """Pattern matches plus the random strings that do not touch one."""
    base = base_spans(text)
    more = [(m.start(), 3, m.end()) for m in apart_from(base, text) if models.score(m[0]) > models.threshold]
    return sorted(base + more) if more else base


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, models: CharacterModels | None = None) -> DataFrame:
    """Secrets of every whole text, as ``kind:start:end`` in code points, end exclusive.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random``.
    ``base_sha256`` is a digest of the pattern matches alone. NULL and empty
    texts have none. Models are trained on the documents unless given.
    """
    models = models or train_models(labelled_strings(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text, models) for text in batch.column(1).to_pylist()]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_written([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            columns = [batch.column(0), *counts[:3], pa.array(digests, pa.string())]
            columns += [pa.array([_written(spans) for spans in found], pa.string()), counts[3]]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
    rows = texts(documents)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
    )


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``[secret]``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents, all of them, with secrets replaced; ``n_chars`` follows the new text."""
    models = train_models(labelled_strings(documents))

    @F.pandas_udf("string")
    def clean(column):
        return column.map(lambda text: redact(text, all_spans(text, models)), na_action="ignore")

    cleaned = documents.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else cleaned


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))
