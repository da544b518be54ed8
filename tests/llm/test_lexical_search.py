"""Ranked search against scoring every document.  All texts are invented for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trackwise.llm import lexical_search
from trackwise.llm.lexical_search import Node, QuerySet, Ranking, Vectors, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> dict:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    out = {}
    for item_id, query in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in query if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1):
            out[item_id, rank] = (doc_id, -score)
    return out


def invented_texts(rng: random.Random, n: int, longest: int) -> list[str]:
    vocabulary = ["".join(rng.choice("aeioubdklmnst") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary[:rng.choice([20, 400])]) for _ in range(rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("block_items", [1024, 3])
def test_ranking_equals_scoring_all(spark, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rng = random.Random(3)
    texts = invented_texts(rng, 500, 60)
    docs = list(enumerate(texts)) + [(1000 + i, texts[i % 7]) for i in range(90)]  # copies have equal scores
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "É日本 émü 12"), (2004, " ".join(texts)), (None, texts[0])]
    items = [(i, t) for i, t in enumerate(invented_texts(rng, 6, 30) + texts[:3])]
    items += [(50, None), (51, ""), (52, "nowhere-found!"), (53, "É日本"), (54, texts[1]), (54, texts[2]), (None, "12 É日本")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = rank_documents(table, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), top=20).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain_ranking(docs, items, 20)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_bounds_hold_and_leave_out_subtrees():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{t}" for t in rng.integers(40 * g, 40 * g + 40, 12)) for g in range(20)]
    queries = QuerySet(texts)
    topic = rng.integers(0, 20, 1500)
    held = [np.unique(np.searchsorted(queries.terms, rng.choice(queries.terms[queries.members[t]], 6))) for t in topic]
    first = np.concatenate([[0], np.cumsum([len(h) for h in held])])
    vectors = Vectors(first, np.concatenate(held), rng.integers(1, 10**10, first[-1]))
    root = Node(vectors, np.arange(1500), queries)
    leaves, nodes = [], [root]
    while nodes:
        node = nodes.pop()
        nodes += node.children
        leaves += [node] * (not node.children)
    dense = np.zeros((1500, len(queries.terms)), np.int64)
    dense[vectors.document, vectors.terms] = vectors.values
    scores = np.stack([dense[:, m].sum(axis=1) for m in queries.members])
    assert all((scores[:, leaf.documents].max(axis=1) <= leaf.bounds).all() for leaf in leaves)
    rankings = [Ranking(5) for _ in texts]
    opened = lexical_search.search(root, np.arange(1500), queries, rankings)
    assert opened < 0.6 * len(leaves) * len(texts)
    for row, ranking in zip(scores, rankings):
        assert list(ranking.ids) == list(np.lexsort((np.arange(1500), -row))[:5])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert rank_documents(none, some).count() == rank_documents(some, none).count() == rank_documents(none, none).count() == 0
