"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so token labels are derived first: a token
of a toxic document counts as toxic if its word or the beginning of its word
occurs far more often in toxic documents than in clean ones.  Near copies of a
training document count once there.

The field has two states.  A token's state depends on its features (word,
first bytes of the word) and on the state before it.  Forward and backward
sums give each token's probability of being toxic; a logistic regression turns
their sum, their maximum and their share into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from trackwise.llm.sampling import SEED, bounded_sample
from trackwise.llm.text_arrays import slices, span_hasher, text_bytes, words

TRAINING_DOCUMENTS = 2_000  # about so many toxic and as many clean documents are learned from
THRESHOLD = 0.3
SPAN_PROBABILITY = 0.5
FEATURES = 1 << 20
STEM_BYTES = (5, 7)
CHAIN = 32  # tokens of a chain; a text is a row of chains
LEAST_ODDS, LEAST_DOCUMENTS = 20, 3
EPOCHS, LEAST_STEPS = 4, 100
RESULT_FIELDS = [StructField("score", DoubleType()), StructField("predicted", IntegerType()),
                 StructField("toxic_spans", ArrayType(ArrayType(IntegerType())))]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # a token's evidence for the toxic state, by feature
    bias: float
    moves: np.ndarray  # 2 x 2 scores of a state after another
    document: np.ndarray  # weights of the document's features


def token_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Feature numbers of each token, one row per kind: its word, and its first bytes."""
    span = span_hasher(data)
    kinds = [span(start, end), *(span(start, np.minimum(end, start + n)) for n in STEM_BYTES)]
    return np.stack([((h + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
                     for i, h in enumerate(kinds)])


def marginals(evidence: np.ndarray, moves: np.ndarray, pairs: bool = False):
    """Probability of the toxic state for each token of equally long chains (tokens x chains).

    With ``pairs`` also the probability of (state, next state), summed over all
    neighbours.
    """
    steps, chains = evidence.shape
    local = np.exp(np.clip(np.stack([np.zeros_like(evidence), evidence], axis=1), -30, 30))
    step = np.exp(moves)
    forward, backward = np.empty((steps, 2, chains)), np.ones((steps, 2, chains))
    forward[0] = local[0] / local[0].sum(axis=0)
    for t in range(1, steps):
        forward[t] = (step.T @ forward[t - 1]) * local[t]
        forward[t] /= forward[t].sum(axis=0)
    for t in range(steps - 2, -1, -1):
        backward[t] = step @ (backward[t + 1] * local[t + 1])
        backward[t] /= backward[t].sum(axis=0)
    joint = forward * backward
    toxic = joint[:, 1] / joint.sum(axis=1)
    if not pairs:
        return toxic
    moved = forward[:-1, :, None] * step[None, :, :, None] * (local[1:] * backward[1:])[:, None]
    moved /= moved.sum(axis=(1, 2), keepdims=True)
    return toxic, moved.sum(axis=(0, 3))


def _chains(first: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each token goes in an array of whole chains, and how many chains there are."""
    counts = np.diff(first)
    chains = -(-counts // CHAIN)
    begin = (np.cumsum(chains) - chains) * CHAIN
    return np.arange(first[-1]) + np.repeat(begin - first[:-1], counts), int(chains.sum())


def token_probabilities(model: ToxicityModel, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    place, n = _chains(first)
    if not n:
        return np.zeros(0)
    evidence = np.full(n * CHAIN, -30.0)
    evidence[place] = sum(model.weights[kind] for kind in features) + model.bias
    evidence = evidence.reshape(n, CHAIN)
    parts = [marginals(evidence[i:i + 16384].T, model.moves).T for i in range(0, n, 16384)]
    return np.concatenate(parts).ravel()[place]


def document_features(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    counts = np.diff(first)
    total, most = np.zeros(len(counts)), np.zeros(len(counts))
    if len(toxic):
        some = counts > 0
        total[some] = np.add.reduceat(toxic, first[:-1][some])
        most[some] = np.maximum.reduceat(toxic, first[:-1][some])
    return np.stack([np.ones(len(counts)), np.log1p(total), most, np.sqrt(total / np.maximum(counts, 1))], axis=1)


def _training_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all tokens, and the index of each text's first token; works through the texts in slices."""
    found, counts = [np.zeros((1 + len(STEM_BYTES), 0), np.int32)], [np.zeros(1, np.int64)]
    for part in slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]):
        data, offsets = text_bytes(part.column("text"))
        start, end, first = words(data, offsets)
        found.append(token_features(data, start, end).astype(np.int32))
        counts.append(np.diff(first))
    return np.concatenate(found, axis=1), np.cumsum(np.concatenate(counts))


def _token_labels(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for tokens of toxic texts with a feature that is far more frequent there than in clean ones."""
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    # The smallest word number is nearly always the same in near copies; of those, one text counts.
    least = np.zeros(len(toxic), np.int64)
    some = np.diff(first) > 0
    if some.any():
        least[some] = np.minimum.reduceat(features[0].astype(np.int64) * 1009 % 1000003, first[:-1][some])
    once = np.zeros(len(toxic), bool)
    once[np.unique(np.stack([least, np.diff(first) // 50, toxic]), axis=1, return_index=True)[1]] = True
    odds = np.zeros(len(text), np.float32)
    for found in features:
        seen = np.unique(text[once[text]] * FEATURES + found[once[text]])
        of_text, feature = seen // FEATURES, seen % FEATURES
        bad = np.bincount(feature[toxic[of_text]], minlength=FEATURES)
        good = np.bincount(feature[~toxic[of_text]], minlength=FEATURES)
        ratio = ((bad + 0.5) / (good + 0.5)) * ((once & ~toxic).sum() + 1) / ((once & toxic).sum() + 1)
        odds = np.maximum(odds, np.where(bad >= LEAST_DOCUMENTS, ratio, 0)[found])
    return toxic[text] & (odds >= LEAST_ODDS)


def fit_toxicity(texts: list[str], toxic: np.ndarray, clean_weight: float = 1.0) -> ToxicityModel:
    """Learn from labelled texts; each clean one stands for ``clean_weight`` clean documents."""
    toxic = np.asarray(toxic, bool)
    features, first = _training_tokens(texts)
    label = _token_labels(features, first, toxic)
    model = ToxicityModel(np.zeros(FEATURES + 1), -5.0, np.zeros((2, 2)), np.array([-3.0, 0, 0, 0]))
    place, n = _chains(first)
    if label.any():
        # The last feature fills up chains; its weight keeps them clean.
        tokens = np.full((len(features), n * CHAIN), FEATURES, np.int32)
        tokens[:, place] = features
        tokens = tokens.reshape(-1, n, CHAIN)
        truth = np.zeros(n * CHAIN, np.int8)
        truth[place] = label
        truth = truth.reshape(n, CHAIN)
        model.weights[-1] = -30
        squares, others = np.full(FEATURES + 1, 1e-8), np.full(5, 1e-8)
        random = np.random.default_rng(SEED)
        batches = -(-n // 1024)
        for _ in range(max(EPOCHS, -(-LEAST_STEPS // batches))):
            for at in np.array_split(random.permutation(n), batches):
                own, states = tokens[:, at], truth[at].T
                evidence = model.weights[own].sum(axis=0).T + model.bias
                probability, pairs = marginals(evidence, model.moves, pairs=True)
                wrong = np.where(own[0].T < FEATURES, states - probability, 0)
                touched, where = np.unique(own, return_inverse=True)
                slope = np.bincount(where.ravel(), np.broadcast_to(wrong.T, own.shape).ravel()) - 0.01 * model.weights[touched]
                slope[touched == FEATURES] = 0
                squares[touched] += slope ** 2
                model.weights[touched] += 0.5 * slope / np.sqrt(squares[touched])
                follows = np.bincount((states[:-1] * 2 + states[1:]).ravel(), minlength=4)
                change = np.append(follows - pairs.ravel() - 0.1 * model.moves.ravel(), wrong.sum())
                others += change ** 2
                change *= 0.3 / np.sqrt(others)
                model.moves += change[:4].reshape(2, 2)
                model.bias += change[4]

    x = document_features(token_probabilities(model, features, first), first)
    weight = np.where(toxic, 1.0, clean_weight)
    for _ in range(60):  # Newton steps of bounded length
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - model.document)
        model.document = model.document + step / max(1.0, np.abs(step).max())
    return model


def learn_toxicity(texts: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``texts`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``limit`` labels of each kind are chosen before any text is looked
    up; of texts that share a ``doc_id`` one is used.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample, sizes = bounded_sample(known, limit, "toxic")
    rows = (texts.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .dropDuplicates(["doc_id"]).select("text", "toxic")).toPandas()
    used = rows["toxic"].value_counts()
    clean_weight = 1.0
    if len(used) == 2:
        clean_weight = (sizes[0] / used[0]) / (sizes[1] / used[1])
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy(), clean_weight)


def _score(batches: Iterator[pa.RecordBatch], schema: pa.Schema, model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        data, offsets = text_bytes(batch.column("_text"))
        start, end, first = words(data, offsets)
        toxic = token_probabilities(model.value, token_features(data, start, end), first)
        x = document_features(toxic, first)
        score = 1 / (1 + np.exp(-np.clip(x @ model.value.document, -30, 30)))
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        hits = np.flatnonzero(toxic >= SPAN_PROBABILITY)
        if len(hits):
            # Offsets count characters: bytes that don't continue one.
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for hit, row in zip(hits, np.searchsorted(first, hits, side="right") - 1):
                begin = characters[offsets[row]]
                span = [int(characters[start[hit]] - begin), int(characters[end[hit]] - begin)]
                if spans[row] and hit and toxic[hit - 1] >= SPAN_PROBABILITY and hit > first[row]:
                    spans[row][-1][1] = span[1]
                else:
                    spans[row].append(span)
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["_text"]).columns, pa.array(score),
             pa.array((score >= THRESHOLD).astype(np.int32)), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
            schema=schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None,
                   texts: DataFrame | None = None, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` with its toxicity, learned from ``labels`` (``doc_id``, ``toxic``) of ``texts``.

    Adds ``score`` (0 to 1), ``predicted`` (1 from a score of ``THRESHOLD``)
    and ``toxic_spans`` (start and end, in characters, of runs of toxic
    words).  ``texts`` is ``docs`` unless given.  Null and empty texts get the score of a text without toxic words.
    ``columns`` names the input columns to hand on (default: all); those named
    like a result are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs if texts is None else texts, labels, limit))
    taken = {f.name for f in RESULT_FIELDS} | {"_text"}
    kept = [c for c in (docs.columns if columns is None else columns) if c.lower() not in taken]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text"))
    schema = StructType([*rows.drop("_text").schema.fields, *RESULT_FIELDS])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _score(batches, arrow, model), schema)
