"""Find secrets in texts: patterns, and a small convolutional network beside them.

Patterns catch assignments to names such as ``password``, access keys and long
hexadecimal numbers.  The network looks at every other long run of characters,
long words included, together with the text around it.  It is trained on
findings of the patterns (secrets) and on other long runs (not secrets); half
of the examples hide the surroundings, so that it also learns from the value
itself.  Its scores are calibrated on examples held out from training, and its
threshold is the highest that keeps the wanted share of all the patterns' findings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from trackwise.llm.sampling import SEED
from trackwise.llm.text_arrays import slices

# The patterns, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]

TRAINING_DOCUMENTS = 20_000
TRAINING_EXAMPLES = 6_000
RECALL = 0.98
BEFORE, WINDOW = 16, 64  # characters before a window's part of the value, and in all
HIDDEN = 0
# Characters of one class look alike to the network: digits, a-f, other letters, capitals, each sign.
CLASS = np.full(128, 1, np.int64)
for _i, _set in enumerate(["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                           " \n\t", "=", ":", "\"'", "_", "-", "/", "+", ".", "@"]):
    CLASS[[ord(c) for c in _set]] = _i + 2
CLASSES = int(CLASS.max()) + 1
WIDTH, FILTERS = 5, 16


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all pattern matches, by start, then kind."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidate_spans(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def windows(text: str, start: int, end: int, hide: bool = False) -> list[np.ndarray]:
    """Character classes around each stretch of the value, so that a long value is seen whole."""
    out = []
    for at in range(start, end, WINDOW - BEFORE):
        part = text[max(at - BEFORE, 0):at + WINDOW - BEFORE].encode("ascii", "replace")
        codes = np.zeros(WINDOW, np.int64)
        gap = max(BEFORE - at, 0)
        codes[gap:gap + len(part)] = CLASS[np.frombuffer(part, np.uint8)]
        if hide:
            codes[:max(BEFORE - (at - start), 0)] = HIDDEN
            codes[BEFORE + end - at:] = HIDDEN
        out.append(codes)
    return out


@dataclass
class SecretModel:
    filters: np.ndarray  # (WIDTH * CLASSES) x FILTERS
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    slope: float = 1.0  # calibration
    shift: float = 0.0
    threshold: float = 0.5

    def _convolve(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which input rows each position reads, and its filter values."""
        rows = np.stack([codes[:, i:WINDOW - WIDTH + 1 + i] + i * CLASSES for i in range(WIDTH)], axis=2)
        return rows, np.maximum(self.filters[rows].sum(axis=2) + self.filter_bias, 0)

    def _pool(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([values.max(axis=1), values.mean(axis=1)], axis=1)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(
            self._pool(self._convolve(codes[i:i + 512])[1]) @ self.output + self.output_bias
            for i in range(0, len(codes), 512))])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(codes) + self.shift, -30, 30)))


def fit_network(codes: np.ndarray, secret: np.ndarray, recall: float = RECALL, epochs: int = 6) -> SecretModel:
    """Train on two thirds of the examples; calibrate and set the threshold on the rest."""
    random = np.random.default_rng(SEED)
    model = SecretModel(random.normal(0, 0.3, (WIDTH * CLASSES, FILTERS)), np.zeros(FILTERS),
                        random.normal(0, 0.3, 2 * FILTERS), 0.0)
    secret = np.asarray(secret, float)
    if len(np.unique(secret)) < 2:
        model.threshold = np.inf  # nothing to learn from: add no spans
        return model
    held = np.arange(len(codes)) % 3 == 2
    weight = np.where(secret > 0, 0.5 / secret.mean(), 0.5 / (1 - secret.mean()))
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        for at in np.array_split(random.permutation(train), max(len(train) // 64, 1)):
            rows, values = model._convolve(codes[at])
            pooled = model._pool(values)
            guess = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.output_bias, -30, 30)))
            wrong = (guess - secret[at]) * weight[at] / len(at)
            back = wrong[:, None] * model.output
            slope = np.repeat(back[:, None, FILTERS:] / values.shape[1], values.shape[1], axis=1)
            best = values.argmax(axis=1)
            slope[np.arange(len(at))[:, None], best, np.arange(FILTERS)] += back[:, :FILTERS]
            slope *= values > 0
            model.output = model.output - rate * (pooled.T @ wrong + 1e-4 * model.output)
            model.output_bias -= rate * wrong.sum()
            change = np.zeros_like(model.filters)
            for i in range(WIDTH):
                np.add.at(change, rows[:, :, i], slope)
            model.filters -= rate * change
            model.filter_bias -= rate * slope.sum(axis=(0, 1))
    raw, truth = model.raw(codes[held]), secret[held]
    x = np.stack([raw, np.ones_like(raw)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(20):  # Newton steps of a logistic calibration
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - truth) + 0.1 * (fit - [1, 0]))
    model.slope, model.shift = map(float, fit)
    if truth.any():
        model.threshold = float(np.quantile(model.probability(codes[held])[truth > 0], 1 - recall, method="lower"))
    return model


def _examples(batches: Iterator[pa.RecordBatch], secret: bool) -> Iterator[pa.RecordBatch]:
    """Windows of the long runs that the patterns find (``secret``), or of the others."""
    for batch in slices(batches):
        codes = []
        for text in batch.column("text").to_pylist():
            base = pattern_spans(text)
            for start, end in candidate_spans(text) if base or not secret else ():
                if any(a < end and start < b for a, b, _ in base) == secret:
                    shown = windows(text, start, end)[0].astype(np.uint8).tobytes()
                    hide = zlib.crc32(shown) % 2 == 1
                    codes.append(windows(text, start, end, hide=True)[0].astype(np.uint8).tobytes() if hide else shown)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary())], ["codes"])


def _as_codes(values: Iterable[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(c, np.uint8) for c in values], np.int64).reshape(-1, WINDOW)


def learn_secrets(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, examples: int = TRAINING_EXAMPLES) -> SecretModel:
    """Train on at most ``examples`` long runs of ``docs``, half of them secrets if there are enough.

    Secrets come from all documents, since they may be rare, and other runs
    from about ``documents`` of them.  The threshold rests on all secrets.
    """
    known = docs.where("text is not null").select("text")
    share = documents / max(known.count(), 1)
    secret = known.mapInArrow(lambda batches: _examples(batches, True), "codes binary").persist()
    other = known.where(F.rand(SEED) < share).mapInArrow(lambda batches: _examples(batches, False), "codes binary")
    # Each task sends its own first rows to the driver, so about as many as needed are drawn before.
    some = secret.where(F.rand(SEED + 1) < examples / max(secret.count(), 1))
    chosen = [_as_codes(r["codes"] for r in rows.orderBy(F.rand(SEED)).limit(examples // 2).collect()) for rows in (some, other)]
    order = np.random.default_rng(SEED).permutation(sum(map(len, chosen)))
    model = fit_network(np.concatenate(chosen)[order], np.repeat([1, 0], [*map(len, chosen)])[order])
    if np.isfinite(model.threshold):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(model.probability(_as_codes(batch.column("codes").to_pylist())))], ["p"])

        scores = secret.mapInArrow(score, "p double")
        model.threshold = scores.agg(F.percentile_approx("p", 1 - RECALL, 10_000)).first()[0]
    secret.unpersist()
    return model


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema, model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        found, codes, owner = [], [], []
        for row, text in enumerate(batch.column("_text").to_pylist()):
            text = text or ""
            spans = pattern_spans(text)
            found.append(spans)
            for start, end in candidate_spans(text):
                if not any(a < end and start < b for a, b, _ in spans):
                    parts = windows(text, start, end)
                    codes += parts
                    owner += [(row, start, end)] * len(parts)
        if codes:
            likely = model.value.probability(np.array(codes)) >= model.value.threshold
            for row, start, end in sorted({owner[i] for i in np.flatnonzero(likely)}):
                found[row].append((start, end, len(PATTERNS)))
        ordered = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in sorted(f, key=lambda s: (s[0], s[2]))]
                   for f in found]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["_text"]).columns, pa.array(ordered, schema.field("secrets").type)], schema=schema)


def find_secrets(docs: DataFrame, columns: list[str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` with ``secrets``: ``kind``, ``start`` and ``end`` (in characters) of each, by start.

    The patterns' findings are always there, with the kinds ``assign``,
    ``access`` and ``hex``; the network adds others as ``learned``.  It is
    trained on ``labelled`` (default: ``docs`` itself).  Null and empty texts
    have no secrets.  ``columns`` names the input columns to hand on (default:
    all); one named ``secrets`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    model = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs if labelled is None else labelled))
    kept = [c for c in (docs.columns if columns is None else columns) if c.lower() not in ("secrets", "_text")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text"))
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([*rows.drop("_text").schema.fields, StructField("secrets", ArrayType(span))])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _scan(batches, arrow, model), schema)
