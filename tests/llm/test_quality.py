import re
from collections import Counter

from pyspark.sql import functions as F

from tablesmith.llm import quality

from .conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_count(spark):
    texts = [
        None, "", "\n \t", "a b c d e f", "a b c d e a b c d e", "a a a a a a a", "x\nx\n x\nx", "é ü ö # $ <>", "one\x0btwo\x1cthree",
        "a b c d e f a b c d e g", "🙂 " * 12, prose(1, 2500) + " " + prose(1, 2500),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judged(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "home products about us contact privacy terms imprint careers press"
    rows = [(i, f"{menu}\n{prose(i, 30)}", "shop") for i in range(30)]
    rows += [(100 + i, f"{menu}\nshort {i}", "shop") for i in range(5)]  # little but the menu
    rows += [(200 + i, f"{prose(500, 40)}\n{prose(501, 40)}", "shop") for i in range(40)]  # copies of one clean document
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in quality.passing(docs).collect()}
    assert set(left) == {*range(30), *range(200, 240)}
    assert left[3] == prose(3, 30)
    assert left[200] == rows[-1][1]


def test_copies_of_one_document_do_not_shield_a_menu(spark):
    menu = "home products about us contact privacy terms imprint careers press"
    rows = [(i, f"{menu}\n{prose(i, 30)}", "shop") for i in range(30)]
    rows += [(100 + i, f"{menu}\n{prose(77, 40)}", "shop") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.text for r in quality.passing(docs).collect()} == {prose(i, 30) for i in range(30)} | {prose(77, 40)}


def test_templates_of_several_lines_go(spark):
    template = "\n".join(prose(900 + i, 10) for i in range(6))
    rows = [(i, f"{template}\n{prose(i, 30)}", "shop") for i in range(30)]
    rows += [(100 + i, f"{template}\n{prose(100 + i, 5)}", "shop") for i in range(30)]  # little but the template
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality.passing(docs).collect()} == {i: prose(i, 30) for i in range(30)}


def test_odd_rows(odd_documents, no_documents):
    verdicts = quality.judged(odd_documents).collect()
    assert len(verdicts) == odd_documents.count()
    assert all(r.base_failed and not r.kept for r in verdicts if r.n_words < 10)
    left = quality.passing(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 3, 9]
    assert quality.judged(no_documents).count() == quality.passing(no_documents).count() == 0
