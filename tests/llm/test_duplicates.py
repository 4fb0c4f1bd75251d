import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tablesmith.llm import components, lines, neardup

from .conftest import prose


def groups_of(links, nodes):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_random_graphs(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(150)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links if link[0] != link[1] for n in link}
    expected = groups_of([link for link in links if link[0] != link[1]], nodes)
    assert found == expected


def test_a_large_group_is_joined_without_pairing_its_members(spark):
    random.seed(9)
    values = [(0, 50)] + [(i, random.randrange(100)) for i in range(1, 300)]
    details = spark.createDataFrame(values, "item long, value long")
    members = components.band_members(details.selectExpr("item", "1L AS band"), "test")
    compared = []
    found = components.band_components(
        members, details, lambda a, b: F.abs(F.col(f"{a}.value") - F.col(f"{b}.value")) <= 20,
        lambda pairs: compared.append(pairs.count()) or pairs, "test")
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i, _ in values}
    assert sum(compared) < 10 * len(values)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    random.seed(2)
    texts = []
    for family in range(12):
        words = prose(family, random.choice([4, 12, 60, 200])).split()
        for _ in range(10):
            copy = list(words)
            for _ in range(random.randrange(0, 1 + len(words) // 20)):
                copy[random.randrange(len(copy))] = f"new{random.random()}"
            texts.append(" ".join(copy).title() if random.random() < 0.3 else " ".join(copy))
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = groups_of(links, range(len(texts)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = neardup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.doc_id for r in neardup.one_of_each(docs).collect()} == set(expected.values())


def test_sketches_of_pairs_at_the_threshold_stay_within_the_limit():
    rng, most = np.random.default_rng(0), neardup.most_differing_bits()
    for _ in range(20):
        flips = 2 * rng.binomial(neardup.BANDS * neardup.ROWS_PER_BAND, 0.25, 10_000)
        places = np.repeat(np.arange(10_000), flips) * neardup.SKETCH_BITS + rng.integers(0, neardup.SKETCH_BITS, flips.sum())
        bits = np.bincount(places, minlength=10_000 * neardup.SKETCH_BITS).reshape(10_000, -1) & 1
        assert bits.sum(axis=1).max() <= most


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = neardup.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    assert {r.doc_id: r.component_id for r in found.collect() if r.doc_id in (1, 2, 9)} == {1: 1, 2: 1, 9: 1}
    left = neardup.one_of_each(odd_documents)
    assert left.columns == odd_documents.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 3, 4, 5, 6, 7, 8, None, None])
    assert neardup.one_of_each(no_documents).count() == 0


def line_set(line):
    return {line[i : i + 10] for i in range(len(line) - 9)} if len(line) >= 10 else {line}


def test_repeated_lines_match_all_pairs(spark):
    random.seed(4)
    base = [prose(i, random.choice([1, 3, 15, 50])) for i in range(15)]
    docs = []
    for doc_id in range(25):
        chosen = [random.choice(base) for _ in range(4)]
        docs.append((doc_id, "\n".join(c.replace("x", "X", 1) if random.random() < 0.4 else c for c in chosen) + "\n"))
    places = [(d, i, line) for d, text in docs for i, line in enumerate(text.split("\n")) if line]
    distinct = sorted({line for _, _, line in places})
    sets = {line: line_set(line) for line in distinct}
    links = [(a, b) for a in distinct for b in distinct if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label, first, expected = groups_of(links, distinct), {}, defaultdict(list)
    for d, i, line in places:
        if first.setdefault(label[line], (d, i)) != (d, i):
            expected[d].append(i)
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: sorted(r.repeats) for r in found} == dict(expected)


def test_lines_that_differ_within_or_after_a_word_stay(spark):
    # The records and addresses are made up for this test.
    texts = [
        "https://example.com/a/report-one", "https://example.com/zzz/unrelated/page", "2024-01-15,ACME,sell,100",
        "2024-01-15,Globex,buy,7", "The capital of France is Paris", "The capital of France is Tokyo",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert lines.repeated_lines(docs).count() == 0


def test_short_lines_at_the_threshold_are_found(spark):
    random.seed(6)
    docs = []
    for common, all_shingles in ((4, 5), (8, 10), (12, 15)):
        for _ in range(200):  # made-up lines; the first is the start of the second
            line = "".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=all_shingles + 7)) + "yz"
            docs.append((len(docs), f"{line[: common + 9]}\n{line}"))
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.repeats == [1] for r in found)
    assert len(found) >= 0.99 * len(docs)


def test_short_lines_with_carriage_returns_stay(spark):
    docs = spark.createDataFrame([(1, "Section 1\r\nMonday 12\r\nChapter 3\r")], "doc_id long, text string")
    assert lines.repeated_lines(docs).count() == 0


def test_lines_of_odd_rows(odd_documents, no_documents):
    assert lines.without_repeated_lines(odd_documents).count() == odd_documents.count()
    left = lines.with_new_lines(odd_documents)
    assert left.columns == odd_documents.columns
    assert {r.doc_id for r in left.collect()} == {1, 3, 4, 5, 6, 7, 8, None}
    assert lines.with_new_lines(no_documents).count() == 0


def test_lines_of_white_space_stay(spark):
    text = "First part of it here\r\n\r\nSecond part of it here\r\n\r\nThird\n\t\nFourth\n\t\nend"
    docs = spark.createDataFrame([(1, text), (2, "\r\n\t\nanother text")], "doc_id long, text string")
    assert {r.text for r in lines.without_repeated_lines(docs).collect()} == {text, "\r\n\t\nanother text"}


def test_lines_that_share_a_passage_only_are_not_compared_in_full(spark, monkeypatch):
    random.seed(5)
    passage, *ends = ("".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for n in (200, *[70] * 40))
    texts = list(enumerate([*(passage + "." + end + "." for end in ends), passage + ".first", passage + ".other"]))
    compared = []
    confirmed = lines._confirmed
    monkeypatch.setattr(lines, "_confirmed", lambda pairs, texts: compared.append(pairs.count()) or confirmed(pairs, texts))
    found = lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found] == [41]
    assert sum(compared) < 42
