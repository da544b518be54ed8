"""The best documents for each query text: exact inner-product search in ball trees.

A document is a sparse vector over the terms of the queries: each term's
weight times its damped frequency in the document, all in whole numbers.  A
query is the set of its terms, and a document's score is the sum of its vector
over that set.

Every task cuts its documents into small trees.  A node keeps the centroid of
its documents and their largest distance from it, separately in the space of
each query's terms, because documents that differ elsewhere are equally good
for that query.  No document below a node can score more than

    centroid x query + distance x length of the query,

so nodes are opened best first, and a whole subtree is left out once its bound
is below the score that the query's last place already has.  Bounds are
floating-point numbers and rounded up; documents in open leaves are scored in
64-bit integers, so the ranking is exact.

Queries are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.llm.text_arrays import slices, span_hasher, text_bytes, words
from trackwise.session import ensure_checkpoint_dir

TOP = 50
BLOCK_BYTES = 4 << 20  # query text in one block; its terms go to every task
BLOCK_ITEMS = 1 << 10
TREE_DOCUMENTS, LEAF_DOCUMENTS = 2048, 32
SLACK = 1 + 1e-9  # bounds sum fewer than a million terms, each off by a relative 2**-53 at most


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each term, in the order of the texts."""
    data, offsets = text_bytes(texts)
    start, end, first = words(data, offsets)
    return np.repeat(np.arange(len(texts)), np.diff(first)), span_hasher(data)(start, end)


class QuerySet:
    """The terms of a block of queries: ``terms`` are sorted hashes, ``members[q]`` the places of query q's terms."""

    def __init__(self, texts: list[str]):
        query, hashes = text_terms(pa.array(texts, pa.string()))
        self.terms, place = np.unique(hashes, return_inverse=True)
        used = np.unique(np.stack([query, place]), axis=1)
        self.members = np.split(used[1], np.searchsorted(used[0], np.arange(1, len(texts))))
        # The queries that use each term, as rows of (term, query) in the order of the terms.
        order = np.argsort(used[1], kind="stable")
        self.users = used[0][order]
        self.first_user = np.searchsorted(used[1][order], np.arange(len(self.terms) + 1))


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, hashes = text_terms(batch.column("text"))
        place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
        pairs, counts = np.unique((text[known].astype(np.int64) << 32) | place[known], return_counts=True)
        cuts = np.searchsorted(pairs >> 32, np.arange(1, batch.num_rows))
        split = lambda values: pa.array([v.astype("<i4").tobytes() for v in np.split(values, cuts)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.bincount(text, minlength=batch.num_rows)),
             split(pairs & 0xFFFFFFFF), split(counts)], ["doc_id", "n", "terms", "counts"])


def _document_frequencies(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(n_terms, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=n_terms)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])


class Vectors:
    """Sparse document vectors: values of document d at ``first[d]:first[d + 1]``."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.first, self.terms, self.values = first, terms, values
        self.document = np.repeat(np.arange(len(first) - 1), np.diff(first))

    def take(self, documents: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[documents]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[documents] - first[:-1], sizes)
        return Vectors(first, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every document with a vector over all terms."""
        return np.bincount(self.document, self.values * dense[self.terms], len(self.first) - 1)


class Node:
    """A ball of documents: an upper bound for every query, and two smaller balls or the documents themselves."""

    def __init__(self, vectors: Vectors, documents: np.ndarray, queries: QuerySet):
        self.bounds = self._bounds(vectors, queries) * SLACK
        self.children, self.documents, self.vectors = (), documents, vectors
        if len(documents) > LEAF_DOCUMENTS:
            near = self._first_half(vectors, len(queries.terms))
            self.children = tuple(Node(vectors.take(part), documents[part], queries)
                                  for part in (np.flatnonzero(near), np.flatnonzero(~near)))
            self.vectors = None

    @staticmethod
    def _bounds(vectors: Vectors, queries: QuerySet) -> np.ndarray:
        n, n_queries = len(vectors.first) - 1, len(queries.members)
        values = vectors.values.astype(np.float64)
        centroid = np.bincount(vectors.terms, values, len(queries.terms)) / n
        counts = np.diff(queries.first_user)
        user_term = np.repeat(np.arange(len(queries.terms)), counts)
        inner = np.bincount(queries.users, centroid[user_term], n_queries)
        # Squared distance in each query's terms: the centroid's own square, corrected where the document has the term.
        square = np.bincount(queries.users, centroid[user_term] ** 2, n_queries)
        change = (values - centroid[vectors.terms]) ** 2 - centroid[vectors.terms] ** 2
        uses = counts[vectors.terms]
        at = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(queries.first_user[vectors.terms], uses)
        cell = np.repeat(vectors.document, uses) * n_queries + queries.users[at]
        distance = np.bincount(cell, np.repeat(change, uses), n * n_queries).reshape(n, n_queries).max(axis=0) + square
        # Subtracting squares loses at most this much.
        distance = np.maximum(distance, 0) + 1e-9 * (square + (values ** 2).max(initial=0) * len(queries.terms))
        return inner + np.sqrt(distance) * np.sqrt([len(m) for m in queries.members])

    @staticmethod
    def _first_half(vectors: Vectors, n_terms: int) -> np.ndarray:
        """The half of the documents nearer to one of two that lie far apart."""
        n = len(vectors.first) - 1
        values = vectors.values.astype(np.float64)
        square = np.bincount(vectors.document, values ** 2, n)
        dense = lambda d: np.bincount(vectors.terms[vectors.document == d], values[vectors.document == d], n_terms)
        centroid = np.bincount(vectors.terms, values, n_terms) / n
        one = dense(np.argmax(square - 2 * vectors.dot(centroid)))
        other = dense(np.argmax(square - 2 * vectors.dot(one)))
        near = np.zeros(n, bool)
        near[np.argsort(vectors.dot(other - one), kind="stable")[:n // 2]] = True
        return near


class Ranking:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document that scores less can't get in."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]


def search(root: Node, ids: np.ndarray, queries: QuerySet, rankings: list[Ranking]) -> int:
    """Add the documents below ``root`` to the rankings; returns how many leaves were opened."""
    opened = 0
    for q, (members, ranking) in enumerate(zip(queries.members, rankings)):
        wanted = np.zeros(len(queries.terms), np.int64)
        wanted[members] = 1
        heap, order = [(-root.bounds[q], 0, root)], 0
        while heap and -heap[0][0] >= ranking.least:
            node = heapq.heappop(heap)[2]
            for child in node.children:
                order += 1
                heapq.heappush(heap, (-child.bounds[q], order, child))
            if not node.children:
                opened += 1
                running = np.concatenate([[0], np.cumsum(node.vectors.values * wanted[node.vectors.terms])])
                ranking.add(np.diff(running[node.vectors.first]), ids[node.documents])
    return opened


def _search_task(batches: Iterator[pa.RecordBatch], queries: QuerySet, weights: np.ndarray, n_documents: int,
                 n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    rankings = [Ranking(top) for _ in queries.members]
    for batch in batches:
        for start in range(0, batch.num_rows, TREE_DOCUMENTS):
            part = batch.slice(start, TREE_DOCUMENTS)
            ids, n = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
            terms, counts = (part.column(c).to_pylist() for c in ("terms", "counts"))
            first = np.concatenate([[0], np.cumsum([len(t) // 4 for t in terms])])
            terms, counts = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (terms, counts))
            damping = np.repeat(100 - 50 + 50 * n * n_documents // max(n_terms, 1), np.diff(first))
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * damping))
            root = Node(Vectors(first, terms, values), np.arange(part.num_rows), queries)
            search(root, ids, queries, rankings)
    sizes = [len(r.ids) for r in rankings]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(rankings)), sizes)), pa.array(np.concatenate([r.ids for r in rankings])),
         pa.array(np.concatenate([r.scores for r in rankings]))], ["query", "doc_id", "score"])


def _best(found: DataFrame, by: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs`` for each item's text, best first.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are left out.  Equal scores are
    ranked by ``doc_id``; only scores above 0 count.  A null text has no
    terms.  Rows with the same ``item_id``, null included, are one item with
    the terms of all of them; a document without id can't be named and is only
    counted in the statistics.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = (items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
             .where("text != ''").checkpoint())
    n_items, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n_items // BLOCK_ITEMS), -(-size // BLOCK_BYTES), 1)
    rankings = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = _rank_block(docs, [r.text for r in rows], top)
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {texts.schema['item_id'].dataType.simpleString()}")
        ranked = found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
        rankings = ranked if rankings is None else rankings.unionByName(ranked)
    return rankings


def _rank_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    queries = QuerySet(texts)
    terms = queries.terms
    counted = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .mapInArrow(lambda batches: _count_terms(batches, terms), "doc_id long, n long, terms binary, counts binary")
               .checkpoint())
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = (counted.select("terms").mapInArrow(lambda batches: _document_frequencies(batches, len(terms)), "term long, df long")
                   .groupBy("term").agg(F.sum("df").alias("df")).collect())
    df = np.zeros(len(terms))
    for row in frequencies:
        df[row.term] = row.df
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * df + 1))).astype(np.int64)
    found = counted.where("doc_id is not null and length(terms) > 0").mapInArrow(
        lambda batches: _search_task(batches, queries, weights, n_documents, n_terms, top), "query long, doc_id long, score long")
    # Two steps, so that one query's places from very many tasks don't meet in one.
    found = _best(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "part"], top)
    return _best(found.drop("rank", "part"), ["query"], top)
