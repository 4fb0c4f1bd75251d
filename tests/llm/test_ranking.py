import math
import random
from collections import Counter

import numpy as np

from tablesmith.llm import balltree, ranking

from .conftest import prose
from .test_passages import WORD


def terms(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def expected_ranking(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    all_terms = sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            length = 100 - 25 + 25 * sum(count.values()) * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * length))
                for t in terms(text)
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranking_matches_a_score_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TREE_DOCUMENTS", 150)
    monkeypatch.setattr(balltree, "LEAF_VECTORS", 8)
    random.seed(5)
    vocabulary = prose(1, 80).split() + ["Été", "x9", "THE"]
    docs = [(i, " ".join(random.choices(vocabulary, k=random.choice([0, 1, 5, 40, 400])))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None)]  # copies tie
    items = [(i, " ".join(random.choices(vocabulary, k=12)) + ", unknownword") for i in range(8)] + [(8, "?"), (9, docs[3][1])]
    found = ranking.ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(tuple(row) for row in found.collect()) == expected_ranking(docs, items, 20)


def test_tree_leaves_far_subtrees_closed(monkeypatch):
    """Groups with words of their own: only the group that a query asks for is scored."""
    opened = []
    times = balltree.SparseRows.times
    columns = np.repeat(np.arange(64) // 8 * 10, 3) + np.tile([0, 1, 2], 64)
    rows = balltree.SparseRows(np.arange(0, 193, 3), columns, np.full(192, 1000) + np.arange(192) % 5)
    monkeypatch.setattr(balltree, "LEAF_VECTORS", 8)
    tree = balltree.build(rows, np.arange(64), 80)
    monkeypatch.setattr(balltree.SparseRows, "times", lambda self, dense: opened.append(len(self)) or times(self, dense))
    query = np.zeros(80, dtype=np.int64)
    query[30:33] = 7
    found = balltree.search(tree, query, 4, [])
    assert {doc for _, doc in found} <= set(range(24, 32))
    assert sum(opened) < 32


def test_ranking_of_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame(
        [(1, "Two words"), (1, "words two"), (2, None), (None, "two words"), (3, "")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranking.ranked_documents(odd_documents, items).collect()] == [(1, 1, 8)]
    assert ranking.ranked_documents(no_documents, items).count() == 0
    assert ranking.ranked_documents(odd_documents, items.limit(0)).count() == 0
