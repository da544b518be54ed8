"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: how often each symbol followed the
last two, the last one, and none.  A symbol's probability comes from the
longest context that has been seen; each context also reserves an escape
probability, by its number of different followers, for symbols that are new to
it and are predicted by the next shorter one.  With the statistics frozen, the
code length of every context and symbol is a table entry, and the code length
of a text is the sum of its entries.  The language with the shortest code wins.

Symbols are the lower-case letters, the bytes of non-ASCII characters, and one
for all else, which separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trackwise.llm.filtering import filter_documents
from trackwise.llm.sampling import bounded_sample
from trackwise.llm.text_arrays import LOWER, slices, text_bytes

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 20_000  # about so many documents of each language are learned from
SYMBOLS = 64
# 0 separates words, 1-26 are letters; the 128 other bytes share the remaining symbols.
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27 + np.arange(128) % 37
SYMBOL = SYMBOL[LOWER]


def contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the number of its context and symbol: (second last, last, symbol)."""
    symbol = SYMBOL[data]
    last, second = np.zeros_like(symbol), np.zeros_like(symbol)
    last[1:], second[2:] = symbol[:-1], symbol[:-2]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    last[begins] = second[begins] = 0
    second[begins[begins + 1 < len(data)] + 1] = 0
    return (second * SYMBOLS + last) * SYMBOLS + symbol


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        found = contexts(data, offsets)
        for row, lang in enumerate(batch.column("lang").to_pylist()):
            own = counts.setdefault(lang, np.zeros(SYMBOLS ** 3, np.int64))
            np.add.at(own, found[offsets[row]:offsets[row + 1]], 1)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "context": seen, "n": own[seen]})


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits to encode each symbol after each context, from counts of (second last, last, symbol)."""
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    full = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    for order in (full.sum(axis=(0, 1)), full.sum(axis=0), full):
        total = order.sum(axis=-1, keepdims=True)
        followers = (order > 0).sum(axis=-1, keepdims=True)
        scale = np.maximum(total + followers, 1)
        escape = np.where(total > 0, followers / scale, 1)
        shorter = np.where(order > 0, order / scale, escape * shorter)
    bits = -np.log2(shorter)
    bits[:, 0, 0] = 0  # what stands between words says nothing about the language
    return bits.reshape(-1).astype(np.float32)


def learn_languages(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (``text``, ``lang``) and their code lengths, one column each.

    Rows without text or language teach nothing.  About ``limit`` documents of
    each language are used.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    chosen, _ = bounded_sample(known, limit, "lang")
    # At most SYMBOLS ** 3 rows a language come back, however many documents there are.
    counted = (chosen.mapInArrow(_count, "lang string, context long, n long")
               .groupBy("lang", "context").agg(F.sum("n").alias("n"))).toPandas()
    langs = sorted(counted["lang"].unique())
    tables = []
    for lang in langs:
        own = counted[counted["lang"] == lang]
        tables.append(code_lengths(np.bincount(own["context"], own["n"], SYMBOLS ** 3)))
    return langs, np.stack(tables, axis=1) if tables else np.zeros((SYMBOLS ** 3, 0), np.float32)


def _predict(batches: Iterator[pa.RecordBatch], schema: pa.Schema, model, unlearned: str) -> Iterator[pa.RecordBatch]:
    langs, table = model.value
    for batch in slices(batches, "_text"):
        texts = batch.column("_text")
        data, offsets = text_bytes(texts)
        found = contexts(data, offsets)
        starts = offsets[:-1]  # empty texts at the end start behind the last byte, where the sums below add a zero
        bits = np.zeros((batch.num_rows, len(langs)))
        if len(data) and langs:
            for i in range(len(langs)):
                bits[:, i] = np.add.reduceat(np.append(table[found, i], 0), starts, dtype=np.float64)
        letters = np.zeros(batch.num_rows, np.int64)
        if len(data):
            letters = np.add.reduceat(np.append(SYMBOL[data] > 0, 0), starts)
        letters[np.diff(offsets) == 0] = 0
        lang, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
        ascii_letters = (SYMBOL[data] > 0) & (data < 128)
        plain = np.concatenate([[0], np.cumsum(ascii_letters)])
        has_ascii = plain[offsets[1:]] > plain[offsets[:-1]]
        for row in np.flatnonzero(letters > 0):
            # Characters outside ASCII need not be letters.
            if not (has_ascii[row] or any(map(str.isalpha, texts[row].as_py()))):
                continue
            if not langs:
                lang[row] = unlearned
            else:
                best = int(bits[row].argmin())
                lang[row] = langs[best]
                score[row] = 1 / np.exp2(np.maximum(bits[row].min() - bits[row], -1000)).sum()
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["_text"]).columns, pa.array(lang), pa.array(score)], schema=schema)


def identify_language(docs: DataFrame, labelled: DataFrame, columns: list[str] | None = None,
                      limit: int = TRAINING_DOCUMENTS, unlearned: str = UNDETERMINED) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (``text``, ``lang``).

    ``score`` (0 to 1) is the language's posterior probability by code length.
    Null texts and texts without letters are ``und`` with score 0.  If
    ``labelled`` teaches no language, all other texts are ``unlearned`` with
    score 0.  ``columns`` names the input columns to hand on (default: all);
    those named like a result are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled, limit))
    kept = [c for c in (docs.columns if columns is None else columns) if c.lower() not in ("lang_pred", "score", "_text")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text"))
    schema = StructType([*rows.drop("_text").schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _predict(batches, arrow, model, unlearned), schema)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no language, in its own columns; learned from its column ``lang``.

    If no document is labelled, every text with a letter stays.
    """
    return filter_documents(docs, lambda d: identify_language(d, d, unlearned="unlearned"), F.col("lang_pred") != UNDETERMINED)
