import random
import re

from pyspark.sql import functions as F

from tablesmith.llm import licenses, secrets
from tablesmith.llm.spans import match_spans


def test_spans_match_the_pattern_module(spark):
    random.seed(5)
    texts = ["", "aab", "🙂ab é ab", "ab" * 3000] + ["".join(random.choices("abc é🙂", k=40)) for _ in range(200)]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for pattern in ("a+b", "b|c ", "(?<=a)b"):
        for r in frame.select("t", match_spans(F.col("t"), pattern).alias("s")).collect():
            assert [(s.start, s.end, s.text) for s in r.s] == [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, r.t)]


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [sorted({n.label for n in r.notices or []}) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


def test_longer_notices_suppress_those_inside(spark):
    assert labels_of(spark, [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "released under the GNU Lesser General Public License v3",
        "Released under CC BY-ND",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "We met under the old tree.",
        None,
    ]) == [["apache-2"], ["bsd-3-clause"], ["lgpl-3"], ["cc-by-nd"], ["mit"], [], []]


def test_standard_notices_and_addresses(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
        "https://creativecommons.org/publicdomain/zero/1.0/": "cc0",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
        "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.": "gpl-3",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "https://mozilla.org/MPL/2.0/": "mpl-2",
        "https://www.eclipse.org/legal/epl-2.0/": "epl-2",
        "https://www.boost.org/LICENSE_1_0.txt": "bsl-1",
        "https://opensource.org/licenses/MIT": "mit",
    }
    assert dict(zip(notices, labels_of(spark, list(notices)), strict=True)) == {n: [label] for n, label in notices.items()}


def test_short_and_double_notices(spark):
    notices = {
        "Released under the GPLv3": ["gpl-3"], "GNU GPLv2 or later": ["gpl-2"], "Licensed under the LGPLv2.1": ["lgpl-2"],
        "Distributed under the BSD license": ["bsd"], "See the GNU General Public License": ["gpl"],
        "Released into the public domain": ["public-domain"], "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2", "mit"],
        "The ruby license plate": [],
    }
    assert dict(zip(notices, labels_of(spark, list(notices)), strict=True)) == notices


def base_counts(text):
    """Words, places of the fixed phrases, and their smallest and largest start, by plain search."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    starts = [i for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None)


def test_fixed_phrases_match_a_plain_search(spark, tmp_path):
    random.seed(7)
    parts = [*licenses.PHRASES, "under the", "MIT License", "cc-by NC", "Élan 2", "\n", "Version", "apache"]
    texts = [" ".join(random.choices(parts, k=random.randrange(12))) for _ in range(150)] + [None, "", "--"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in licenses.document_licenses(spark, str(tmp_path)).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == base_counts(texts[r.doc_id])


def test_every_rule_is_reachable():
    rules = licenses.signature_rules()
    assert len(rules) > 300
    for rule in rules:
        re.compile(rule["pattern"])
        assert any(clue in rule["pattern"] for clue in licenses.CLUES)


def test_scans_of_odd_rows(odd_documents, no_documents):
    assert licenses.find_licenses(odd_documents).count() == odd_documents.count()
    assert licenses.find_licenses(no_documents).count() == 0
    model = secrets.train_log_odds(secrets.labelled_strings(no_documents, n_random=50))
    assert secrets.find_secrets(odd_documents, model).count() == odd_documents.count()


def test_secrets_of_known_form(spark):
    # The credentials are made up for this test.
    texts = [
        'password = "hunter2hunter2"', "PassWord:short", "token: secret: abcdefgh1", "AKIA" + "A1" * 8, "AKIAA1A1A1", "0123456789abcdef" * 2,
        "0123456789abcdef", "api_key=" + "0f" * 20, None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, [0.0] * 128 * 128).orderBy("doc_id").collect()
    assert [[(secrets.KINDS[s.kind], s.start, s.end) for s in r.known] for r in found] == [
        [("assign", 0, 26)], [], [], [("access", 0, 20)], [], [("hex", 0, 32)], [],
        [("assign", 0, 48), ("hex", 8, 48)], [],
    ]


def test_models_tell_random_strings_from_identifiers(spark):
    random.seed(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    parts = ["account", "holding", "report", "value", "index", "sector", "weight", "restriction", "quarter", "manager"]
    names = ["_".join(random.sample(parts, 4)) for _ in range(400)]
    keys = ["".join(random.choices(letters, k=32)) for _ in range(200)]  # made up for this test
    train = spark.createDataFrame([(i, " ".join(names[i * 10 : i * 10 + 10])) for i in range(20)], "doc_id long, text string")
    model = secrets.train_log_odds(secrets.labelled_strings(train, n_random=4000))
    held_out = [(i, f"see {s} there") for i, s in enumerate(names[200:] + keys)]
    found = secrets.find_secrets(spark.createDataFrame(held_out, "doc_id long, text string"), model).collect()
    hits = {r.doc_id for r in found if r.random}
    assert len([i for i in hits if i >= 200]) >= 195 and len([i for i in hits if i < 200]) <= 5


def test_real_identifiers_are_no_secrets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = secrets.train_log_odds(secrets.labelled_strings(docs))
    names = [
        "AbstractSingletonProxyFactoryBean", "MAX_CONNECTION_POOL_SIZE_DEFAULT", "com/example/project/service/impl/UserServiceImplTest",
        "test_that_the_parser_keeps_every_line", "node-modules/webpack-dev-server/client",
    ]
    keys = ["kD93jfLQ0vXz81mNqPwR7tYb", "Zx9Qw3Er7Ty1Ui5Op2As8Df4Gh6Jk0", "b64aGVsbG8gd29ybGQgMTIz9xQz7Kp"]  # made up for this test
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(names + keys)), "doc_id long, text string"), model)
    assert {r.doc_id for r in found.collect() if r.random} == {5, 6, 7}
