import random
import re

import numpy as np
import pytest

from tablesmith.llm import passages, queryset
from tablesmith.llm.fmindex import FMIndex

from .conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    """Hit words and items of one text, by trying every place."""
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        windows = [theirs[i : i + 10] for i in range(max(1, len(theirs) - 9))] if theirs else []
        for window in windows:
            for at in range(len(mine) - len(window) + 1):
                if mine[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(mine), sorted(hit), sorted(found)


def test_index_finds_every_phrase_of_random_texts():
    random = np.random.default_rng(0)
    for _ in range(60):
        text = random.integers(0, random.integers(2, 6), random.integers(1, 200))
        text[-1] = 0
        index = FMIndex.from_columns(**FMIndex.of(text).to_columns())
        phrases = random.integers(1, 6, (20, 4))
        for phrase in phrases:
            phrase[: random.integers(0, 4)] = -1
        phrases[phrases > text.max()] = 0
        for phrase, low, high in zip(phrases, *index.ranges(phrases), strict=True):
            wanted = [word for word in phrase if word != -1]
            places = [i for i in range(len(text)) if 0 not in wanted and list(text[i : i + len(wanted)]) == wanted]
            assert sorted(index.text_places(np.arange(low, high))) == places


@pytest.mark.parametrize("max_chars", [queryset.MAX_BATCH_CHARS, 300])
def test_passages_match_a_search_of_every_place(spark, monkeypatch, max_chars):
    monkeypatch.setattr(queryset.text_batches, "__defaults__", (max_chars,))
    random.seed(3)
    items = [(i, prose(i, random.choice([1, 4, 9, 10, 11, 25]))) for i in range(12)] + [(10, prose(10, 12)), (99, "?!")]
    texts = []
    for doc in range(40):
        parts = [prose(100 + doc, random.randrange(30))]
        for _ in range(random.randrange(4)):
            passage = random.choice(items)[1].split()
            at = random.randrange(len(passage))
            parts += [" ".join(passage[at : at + random.randrange(8, 20)]).title(), random.choice(["été", "-", "X9"])]
        texts.append("\n".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = passages.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        hit = [i for span in row.spans for i in range(span.start, span.end)]
        assert (row.n_words, hit, row["items"]) == brute_force(texts[row.doc_id], items)


def test_passages_are_cut_out_of_the_text(spark):
    item = "One two three, four five six seven eight nine ten."
    docs = spark.createDataFrame(
        [(1, f"Before. {item.upper()} After", "x", 5), (2, "one two three four", "x", 18), (3, None, None, None)],
        "doc_id long, text string, row string, n_chars long")
    left = passages.without_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(left.collect()) == [(1, "Before. . After", "x", 15), (2, "one two three four", "x", 18), (3, None, None, None)]


def test_passages_of_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame(
        [(1, prose(7, 12)), (2, None), (None, prose(1, 60)), (3, ""), (3, "two words")], "item_id long, text string")
    found = passages.benchmark_passages(odd_documents, benchmark)
    assert found.count() == odd_documents.count()
    assert {r.doc_id: r["items"] for r in found.collect() if r["items"]} == {7: ["1"], 8: ["3"]}
    assert passages.benchmark_passages(no_documents, benchmark).count() == 0
    assert passages.benchmark_passages(odd_documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
