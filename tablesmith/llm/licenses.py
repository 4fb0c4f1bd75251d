"""Find license notices in texts with an ordered list of signature rules."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.spans import match_spans
from tablesmith.session import read_table

# Fixed phrases and the labels they stand for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licenses by label: words of which every form of the name holds one, and the forms.
# All patterns are written for lower-case words parted by single spaces.
NAMES = {
    "mit": ("mit", "mit"),
    "mit-0": ("mit", "mit 0|mit no attribution"),
    "x11": ("x11", "x11"),
    "expat": ("expat", "expat"),
    "isc": ("isc", "isc"),
    "0bsd": ("bsd", "0bsd|zero clause bsd|bsd zero clause"),
    "bsd-1-clause": ("bsd", "(?:1|one) clause bsd|bsd (?:1|one) clause"),
    "bsd-2-clause": ("bsd", "(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd"),
    "bsd-3-clause": ("bsd", "(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|revised|modified) bsd"),
    "bsd-4-clause": ("bsd", "(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd"),
    "apache-1": ("apache", "apache(?: software)?(?: license)?(?: version| ?v)? ?1(?: [01])?"),
    "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version| ?v)? ?2(?: 0)?"),
    "gpl-1": ("gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version| ?v)? ?1(?: 0)?(?: only| or later)?"),
    "gpl-2": ("gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version| ?v)? ?2(?: 0)?(?: only| or later)?"),
    "gpl-3": ("gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version| ?v)? ?3(?: 0)?(?: only| or later)?"),
    "lgpl-2": ("lgpl|general public", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: version| ?v)? ?2(?: [01])?"),
    "lgpl-3": ("lgpl|general public", "(?:gnu )?(?:lgpl|lesser general public license)(?: version| ?v)? ?3(?: 0)?"),
    "agpl-3": ("agpl|affero", "(?:gnu )?(?:agpl|affero general public license)(?: version| ?v)? ?3(?: 0)?"),
    "gfdl": ("free documentation", "(?:gnu )?free documentation license"),
    "mpl-1": ("mpl|mozilla", "(?:mpl|mozilla public license)(?: version| ?v)? ?1(?: [01])?"),
    "mpl-2": ("mpl|mozilla", "(?:mpl|mozilla public license)(?: version| ?v)? ?2(?: 0)?"),
    "epl-1": ("epl|eclipse", "(?:epl|eclipse public license)(?: version| ?v)? ?1(?: 0)?"),
    "epl-2": ("epl|eclipse", "(?:epl|eclipse public license)(?: version| ?v)? ?2(?: 0)?"),
    "edl-1": ("eclipse", "eclipse distribution license(?: version| ?v)? ?1(?: 0)?"),
    "cpl-1": ("common public", "common public license(?: version| ?v)? ?1(?: 0)?"),
    "cddl-1": ("cddl|common development", "(?:cddl|common development and distribution license)(?: version| ?v)? ?1(?: [01])?"),
    "eupl-1": ("eupl|european union", "(?:eupl|european union public licen[cs]e)(?: version| ?v)? ?1(?: [012])?"),
    "bsl-1": ("boost", "boost software license(?: version| ?v)?(?: 1 0)?"),
    "busl-1.1": ("business source", "business source license(?: version| ?v)?(?: 1 1)?"),
    "sspl-1": ("sspl|server side", "sspl|server side public license(?: version| ?v)?(?: 1)?"),
    "elastic-2": ("elastic", "elastic license(?: version| ?v)? ?2(?: 0)?"),
    "artistic-1": ("artistic", "artistic license(?: version| ?v)? ?1(?: 0)?"),
    "artistic-2": ("artistic", "artistic license(?: version| ?v)? ?2(?: 0)?"),
    "zlib": ("zlib", "zlib|zlib libpng"),
    "libpng": ("libpng", "libpng"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl|do what the", "wtfpl|do what the fuck you want to public license"),
    "psf-2": ("python software", "python software foundation(?: license)?(?: version| ?v)?(?: 2)?"),
    "ruby": ("ruby", "ruby"),
    "php-3": ("php", "php(?: license)?(?: version| ?v)? ?3(?: 0| 01)?"),
    "perl": ("perl", "perl|same terms as perl(?: itself)?"),
    "postgresql": ("postgresql", "postgresql"),
    "openssl": ("openssl", "openssl"),
    "ncsa": ("ncsa", "ncsa|university of illinois ncsa open source"),
    "afl-3": ("academic free", "academic free license(?: version| ?v)? ?3(?: 0)?"),
    "osl-3": ("open software", "open software license(?: version| ?v)? ?3(?: 0)?"),
    "ms-pl": ("ms pl|microsoft public", "ms pl|microsoft public license"),
    "ms-rl": ("ms rl|microsoft reciprocal", "ms rl|microsoft reciprocal license"),
    "ofl-1.1": ("ofl|open font", "(?:sil )?(?:ofl|open font license)(?: version| ?v)?(?: 1 1)?"),
    "odbl": ("odbl|database", "odbl|open (?:data commons open )?database license"),
    "odc-by": ("odc by|open data commons", "odc by|open data commons attribution license"),
    "pddl": ("pddl|public domain", "pddl|public domain dedication and license"),
    "cc0": ("cc0|cc zero|creative commons", "cc0|cc zero|creative commons zero"),
    "cc-by": ("cc by|creative commons", "cc by|creative commons attribution"),
    "cc-by-sa": ("cc by|creative commons", "cc by sa|creative commons attribution share ?alike"),
    "cc-by-nd": ("cc by|creative commons", "cc by nd|creative commons attribution no ?deriv(?:ative)?s?"),
    "cc-by-nc": ("cc by|creative commons", "cc by nc|creative commons attribution non ?commercial"),
    "cc-by-nc-sa": ("cc by|creative commons", "cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("cc by|creative commons", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
}

# Families named without a version.
NAMES |= {
    "bsd": ("bsd", "bsd"),
    "gpl": ("gpl|general public", "(?:gnu )?gpl|gnu general public license"),
    "lgpl": ("lgpl|general public", "(?:gnu )?lgpl|gnu (?:lesser|library) general public license"),
    "agpl": ("agpl|affero", "(?:gnu )?agpl|gnu affero general public license"),
}

# Ways to name a license, with their priority and how sure they are.
FORMS = {
    "spdx license identifier (?:{})": ("spdx license identifier", 4, 1.0),
    "(?:licen[sc]ed|released|distributed|available|provided|published|covered|redistributed|used) "
    "under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:{})(?: licen[sc]e)?": (" under ", 3, 0.9),
    "(?:opensource|spdx|gnu|apache|creativecommons|mozilla) org licen[sc]es (?:{})": (" org licen", 3, 0.9),
    "licen[sc]e (?:is )?(?:{})": ("licen", 2, 0.7),
    "(?:{}) licen[sc]e(?! (?:plate|key|fee|server|number)s?(?: |$))": (" licen", 1, 0.6),
}

# Versions and ports that follow the name of a Creative Commons license.
_CC_VERSION = "(?: (?:version |v ?)?[1-4] [05])?(?: (?:international|unported|generic))?(?: public)?"
NAMES |= {
    label: (keywords, f"(?:{names}){_CC_VERSION}") for label, (keywords, names) in NAMES.items() if label.startswith("cc")
}

# Addresses of the license texts, as plain words.
ADDRESSES = {
    "apache org licenses license 2 0": "apache-2",
    "apache org licenses license 1 [01]": "apache-1",
    **{
        f"creativecommons org licenses {kind.replace('-', ' ')} [1-4] [05]": f"cc-{kind}"
        for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    },
    "creativecommons org publicdomain zero 1 0": "cc0",
    "creativecommons org (?:publicdomain mark 1 0|licenses publicdomain)": "public-domain",
    **{
        f"gnu org (?:licenses|copyleft) (?:old licenses )?{kind} {version}(?: [01])?": f"{kind}-{version}"
        for kind, version in (("gpl", 1), ("gpl", 2), ("gpl", 3), ("lgpl", 2), ("lgpl", 3), ("agpl", 3))
    },
    "gnu org (?:licenses|copyleft) gpl": "gpl",
    "gnu org (?:licenses|copyleft) lgpl": "lgpl",
    "gnu org (?:licenses|copyleft) fdl": "gfdl",
    "mozilla org mpl 2 0": "mpl-2",
    "mozilla org mpl 1 [01]": "mpl-1",
    "eclipse org legal epl (?:2 0|v20)": "epl-2",
    "eclipse org legal epl (?:1 0|v10)": "epl-1",
    "eclipse org org documents edl v10": "edl-1",
    "boost org license 1 0": "bsl-1",
    "opendatacommons org licenses odbl": "odbl",
    "opendatacommons org licenses by": "odc-by",
    "opendatacommons org licenses pddl": "pddl",
    "sil org ofl": "ofl-1.1",
    "php net license 3 01?": "php-3",
}

_GNU_GRANT = "{} as published by the free software foundation (?:either )?version {}"

# Sentences of the license texts themselves.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of .{1,80}? nor the names of its contributors may be used": "bsd-3-clause",
    "all advertising materials mentioning features or use of this software": "bsd-4-clause",
    "this program is free software you can redistribute it and or modify it under": "gpl",
    "this library is free software you can redistribute it and or modify it under": "lgpl",
    **{
        _GNU_GRANT.format(name, version): f"{kind}-{version[0]}"
        for kind, name, versions in (
            ("gpl", "gnu general public license", ("1", "2", "3")),
            ("lgpl", "gnu (?:lesser|library) general public license", ("2(?: 1)?", "3")),
            ("agpl", "gnu affero general public license", ("3",)),
        )
        for version in versions
    },
    "subject to the terms of the mozilla public license": "mpl",
    "subject to the terms of the mozilla public license (?:version |v )?2 0": "mpl-2",
    "subject to the (?:terms of the )?mozilla public license (?:version |v )?1 [01]": "mpl-1",
    "subject to the terms of the common development and distribution license": "cddl-1",
    "governed by a bsd style license": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "altered source versions must be plainly marked as such": "zlib",
    "permission is granted to copy distribute and or modify this document under": "gfdl",
    "everyone is permitted to copy and distribute verbatim copies of this license document": "gnu",
    "boost software license version 1 0 august 17th 2003": "bsl-1",
    "has waived all copyright and related or neighboring rights": "cc0",
    "(?:dedicated?|released|placed|put) (?:to|in|into) the public domain": "public-domain",
    **{
        f"gnu {name}(?: version| ?v)? ?{version}(?: [01])?(?: only| or later)?": f"{short}-{version}"
        for short, names, versions in (
            ("gpl", ("gpl", "general public license"), (1, 2, 3)),
            ("lgpl", ("lgpl", "lesser general public license", "library general public license"), (2, 3)),
            ("agpl", ("agpl", "affero general public license"), (3,)),
        )
        for name in names for version in versions
    },
    "gnu general public license": "gpl",
    "gnu (?:lesser|library) general public license": "lgpl",
    "gnu affero general public license": "agpl",
    # Two licenses to choose from, as projects in some languages commonly offer.
    "(?<=apache 2 0 or )mit": "mit",
    "mit(?= or apache 2 0)": "mit",
    "(?<=mit or )apache 2 0": "apache-2",
    "apache 2 0(?= or mit)": "apache-2",
    "all rights reserved": "all-rights-reserved",
}

# A text without any of these cannot match a rule.
CLUES = (
    "licen", " under ", "cc by", "cc0", "cc zero", "creative commons", "public domain", "permission ", "redistribut",
    "neither the name", "advertising materials", "free software", "unencumbered", "plainly marked", "all rights reserved",
    "waived all copyright", "public license", "creativecommons org", "mozilla org mpl", "eclipse org", "gnu ", "sil org ofl",
    "apache 2 0",
)

_RULES = "array<struct<label:string,clue:string,keywords:array<string>,pattern:string,priority:int,score:double>>"
_FOUND = "array<struct<start:int,end:int,priority:int,score:double,label:string>>"
_HIGHEST = 6


def signature_rules() -> list[dict]:
    """All rules in order: every way to name every license, then sentences and fixed phrases.

    A rule is only tried on a text that holds its ``clue`` and one of its
    ``keywords``.  ``priority`` decides between overlapping matches.
    """
    rules = [
        (label, clue, keywords.split("|"), form.format(names), priority, score)
        for form, (clue, priority, score) in FORMS.items()
        for label, (keywords, names) in NAMES.items()
    ]
    rules += [(label, _longest_plain(text), [""], text, 4, 1.0) for text, label in ADDRESSES.items()]
    rules += [(label, _longest_plain(text), [""], text, 5, 1.0) for text, label in SENTENCES.items()]
    rules += [(label, phrase, [""], phrase, _HIGHEST, 0.9) for phrase, label in PHRASES.items()]
    return [
        {"label": label, "clue": clue, "keywords": keywords, "pattern": _whole_words(pattern), "priority": priority,
         "score": score}
        for label, clue, keywords, pattern, priority, score in rules
    ]


def _whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _longest_plain(pattern: str) -> str:
    """The longest run of plain words that every match of a pattern holds."""
    while pattern != (outer := re.sub(r"\([^()]*\)\??|\[[^]]*\]", "|", pattern)):
        pattern = outer
    always = re.sub(r".[?*]", "|", pattern)
    return max("".join(c if c.isalnum() or c == " " else "|" for c in always).split("|"), key=len)


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, parted by single spaces; ASCII signs and white space part words."""
    return F.trim(F.lower(F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _matches(words: Column) -> Column:
    """Matches of all rules, the longest of those that start together first."""
    rules = F.from_json(F.lit(json.dumps(signature_rules())), _RULES)
    active = F.filter(rules, lambda r: F.contains(words, r["clue"]) & F.exists(
        r["keywords"], lambda k: F.contains(words, k)))
    found = F.flatten(F.transform(active, lambda r: F.transform(match_spans(words, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("end"), (-r["priority"]).alias("priority"),
        r["score"].alias("score"), r["label"].alias("label"),
    ))))
    return F.transform(F.array_sort(found), lambda m: F.struct(
        m["start"].alias("start"), (-m["end"]).alias("end"), (-m["priority"]).alias("priority"),
        m["score"].alias("score"), m["label"].alias("label"),
    )).cast(_FOUND)


def _uncontained(matches: Column) -> Column:
    """Drop each match that lies inside another of the same or a higher priority.

    Whatever contains a match comes before it, so one pass is enough: ``reach``
    holds, for each priority, how far matches of at least that priority go.
    """
    def step(done: Column, match: Column) -> Column:
        inside = F.get(done["reach"], match["priority"]) >= match["end"]
        return F.struct(
            F.transform(done["reach"], lambda end, priority: F.when(
                priority <= match["priority"], F.greatest(end, match["end"])).otherwise(end)).alias("reach"),
            F.when(inside, done["kept"]).otherwise(F.concat(done["kept"], F.array(match))).alias("kept"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), _HIGHEST + 1).alias("reach"), F.array().cast(_FOUND).alias("kept")
    )
    return F.aggregate(matches, start, step, lambda done: done["kept"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices in every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``words`` (the text as plain words), ``phrases`` (spans of
    the fixed ``PHRASES``) and ``notices`` (matches of all rules that no other
    match suppresses), with places in ``words``.  A null text has no words;
    repeated rows get equal results.
    """
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    phrase = _whole_words("|".join(PHRASES))
    suspicious = F.col("words").rlike("|".join(CLUES))
    return words.select(
        "doc_id", "words",
        F.when(F.col("words").rlike(phrase), match_spans(F.col("words"), phrase)).alias("phrases"),
        F.when(suspicious, _uncontained(_matches(F.col("words")))).alias("notices"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents, and where the fixed phrases stand."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    before = lambda spans, place: _spaces(F.substring("words", F.lit(1), F.get(spans, place)["start"]))
    n_phrases = F.coalesce(F.size("phrases"), F.lit(0))
    names = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    phrase_labels = F.coalesce(F.transform("phrases", lambda s: names[s["text"]]), F.array().cast("array<string>"))
    notice_labels = F.coalesce(F.col("notices.label"), F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        F.when(F.col("words") == "", F.lit(0)).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words"),
        n_phrases.cast("long").alias("n_base"),
        F.when(n_phrases > 0, before(F.col("phrases"), F.lit(0))).alias("first_word"),
        F.when(n_phrases > 0, before(F.col("phrases"), n_phrases - 1)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrase_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrase_labels, notice_labels)), ",").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )
