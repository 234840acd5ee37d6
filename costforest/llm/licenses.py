"""Find license mentions in texts by ordered signature rules.

Every license has a name pattern and identifiers; ``RULES`` states each in the
forms in which licenses are cited: an identifier in a statement (``"license":
"MIT"``, "licensed under MIT or Apache-2.0"), a link, a grant ("released under
...") and the bare name.  ``NOTICES`` adds the standard
notices and sentences of the licenses' own wording, which need no name.  A rule
runs only on texts that contain its keyword.  Where detections overlap, one that lies inside another
of higher priority (or of the same priority and greater length) is dropped.

In patterns and keywords a blank stands for any run of characters that are no
letters or digits; in links, of those that a link can hold.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from costforest.llm.batches import map_texts

#: Phrases that settle a license by themselves, wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: What GNU notices say between a license's name and its version.
PUBLISHED = "(?: as published by the free software foundation(?: inc)?)?(?: either)?"
#: Follows a name that stands for the license in any version, where none is given.
ANY_VERSION = f"(?!{PUBLISHED}(?: ?version| ?v)? ?[0-9])"
#: Label, keywords of which any mention contains one, name, identifier, and path in a link.
LICENSES = [
    ("mit", "mit", "(?:the )?mit(?: expat)? licen[sc]e", "mit", "licenses mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0", "licenses mit 0"),
    ("apache-1.1", "apache", "apache software licen[sc]e(?: ?version| ?v)? ?1 1", "apache 1 1", "licenses license 1 1"),
    ("apache-2", "apache", "apache(?: software)? licen[sc]e(?: ?version| ?v)? ?2(?: 0)?", "apache 2 0", "licenses license 2 0"),
    ("bsd-1-clause", "bsd", "(?:(?:1|one) clause bsd(?: licen[sc]e)?|bsd(?: licen[sc]e)? (?:1|one) clause(?: licen[sc]e)?)", "bsd 1 clause", "licenses bsd 1 clause"),
    ("bsd-2-clause", "bsd", "(?:(?:(?:2|two) clause|simplified|freebsd) bsd(?: licen[sc]e)?|bsd(?: licen[sc]e)? (?:2|two) clause(?: licen[sc]e)?)", "bsd 2 clause", "licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:(?:(?:3|three) clause|new|modified|revised) bsd(?: licen[sc]e)?|bsd(?: licen[sc]e)? (?:3|three) clause(?: licen[sc]e)?)", "bsd 3 clause", "licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:(?:(?:4|four) clause|original) bsd(?: licen[sc]e)?|bsd(?: licen[sc]e)? (?:4|four) clause(?: licen[sc]e)?)", "bsd 4 clause", "licenses bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)", "0bsd", "licenses 0bsd"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", "bsd", "licenses bsd"),
    ("apache", "apache", f"apache(?: software)? licen[sc]e{ANY_VERSION}", f"apache{ANY_VERSION}", "apache org licenses html"),
    ("gpl", "gpl|general public", f"(?:gnu general public licen[sc]e|gnu gpl|gpl){ANY_VERSION}", f"gpl{ANY_VERSION}", "licenses gpl html"),
    ("lgpl", "lgpl|library general|lesser general", f"(?:gnu (?:library|lesser) general public licen[sc]e|lgpl){ANY_VERSION}", f"lgpl{ANY_VERSION}",
     "licenses lgpl html"),
    ("agpl", "agpl|affero", f"(?:gnu affero general public licen[sc]e|agpl){ANY_VERSION}", f"agpl{ANY_VERSION}", "licenses agpl html"),
    ("gpl-1", "gpl|general public", "(?:gnu general public licen[sc]e|gnu gpl|gpl)(?: ?version| ?v)? ?1(?: 0)?", "gpl 1 0(?: only| or later)?", "licenses gpl 1 0"),
    ("gpl-2", "gpl|general public", "(?:gnu general public licen[sc]e|gnu gpl|gpl)(?: ?version| ?v)? ?2(?: 0)?", "gpl 2 0(?: only| or later)?", "licenses gpl 2 0"),
    ("gpl-3", "gpl|general public", "(?:gnu general public licen[sc]e|gnu gpl|gpl)(?: ?version| ?v)? ?3(?: 0)?", "gpl 3 0(?: only| or later)?", "licenses gpl 3 0"),
    ("lgpl-2", "lgpl|library general|lesser general", "(?:gnu library general public licen[sc]e|lgpl)(?: ?version| ?v)? ?2(?: 0)?", "lgpl 2 0(?: only| or later)?", "licenses lgpl 2 0"),
    ("lgpl-2.1", "lgpl|library general|lesser general", "(?:gnu lesser general public licen[sc]e|lgpl)(?: ?version| ?v)? ?2 1", "lgpl 2 1(?: only| or later)?", "licenses lgpl 2 1"),
    ("lgpl-3", "lgpl|library general|lesser general", "(?:gnu lesser general public licen[sc]e|lgpl)(?: ?version| ?v)? ?3(?: 0)?", "lgpl 3 0(?: only| or later)?", "licenses lgpl 3 0"),
    ("agpl-3", "agpl|affero", "(?:gnu affero general public licen[sc]e|agpl)(?: ?version| ?v)? ?3(?: 0)?", "agpl 3 0(?: only| or later)?", "licenses agpl 3 0"),
    ("gfdl-1.2", "free", "gnu free documentation licen[sc]e(?: ?version| ?v)? ?1 2", "gfdl 1 2(?: only| or later)?", "licenses fdl 1 2"),
    ("gfdl-1.3", "free", "gnu free documentation licen[sc]e(?: ?version| ?v)? ?1 3", "gfdl 1 3(?: only| or later)?", "licenses fdl 1 3"),
    ("mpl-1.1", "mpl|mozilla", "(?:mozilla public licen[sc]e|mpl)(?: ?version| ?v)? ?1 1", "mpl 1 1", "mpl 1 1"),
    ("mpl-2", "mpl|mozilla", "(?:mozilla public licen[sc]e|mpl)(?: ?version| ?v)? ?2(?: 0)?", "mpl 2 0", "mpl 2 0"),
    ("epl-1", "epl|eclipse", "(?:eclipse public licen[sc]e|epl)(?: ?version| ?v)? ?1(?: 0)?", "epl 1 0", "legal epl v10"),
    ("epl-2", "epl|eclipse", "(?:eclipse public licen[sc]e|epl)(?: ?version| ?v)? ?2(?: 0)?", "epl 2 0", "legal epl 2 0"),
    ("cddl-1", "cddl|common development", "(?:common development and distribution licen[sc]e|cddl)(?: ?version| ?v)? ?1(?: 0)?", "cddl 1 0", "licenses cddl 1 0"),
    ("cpl-1", "common", "common public licen[sc]e(?: ?version| ?v)? ?1(?: 0)?", "cpl 1 0", "licenses cpl 1 0"),
    ("eupl-1.1", "eupl|european union", "(?:european union public licen[sc]e|eupl)(?: ?version| ?v)? ?1 1", "eupl 1 1", "eupl 1 1"),
    ("eupl-1.2", "eupl|european union", "(?:european union public licen[sc]e|eupl)(?: ?version| ?v)? ?1 2", "eupl 1 2", "eupl 1 2"),
    ("cc0", "cc0", "(?:creative commons zero|cc0)(?: 1 0)?(?: universal)?", "cc0 1 0", "publicdomain zero 1 0"),
    ("cc-by", "cc by|cc-by|creative", "(?:cc by|creative commons attribution)(?: [1-4] [05])?(?: international)?", "cc by [1-4] [05]", "licenses by [1-4] [05]"),
    ("cc-by-sa", "cc by|cc-by|creative", "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?", "cc by sa [1-4] [05]", "licenses by sa [1-4] [05]"),
    ("cc-by-nd", "cc by|cc-by|creative", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?", "cc by nd [1-4] [05]", "licenses by nd [1-4] [05]"),
    ("cc-by-nc", "cc by|cc-by|creative", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?", "cc by nc [1-4] [05]", "licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", "cc by|cc-by|creative", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?", "cc by nc sa [1-4] [05]", "licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "cc by|cc-by|creative", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?", "cc by nc nd [1-4] [05]", "licenses by nc nd [1-4] [05]"),
    ("public-domain", "domain", "(?:in|into|to) the public domain", "publicdomain", "publicdomain mark"),
    ("unlicense", "unlicense", "the unlicense", "unlicense", "unlicense org"),
    ("isc", "isc", "isc licen[sc]e", "isc", "licenses isc"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "zlib", "licenses zlib"),
    ("bsl-1", "boost", "boost software licen[sc]e(?: ?version| ?v)?(?: ?1(?: 0)?)?", "bsl 1 0", "licenses bsl 1 0"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl", "wtfpl net"),
    ("artistic-1", "artistic", "artistic licen[sc]e(?: ?version| ?v)? ?1(?: 0)?", "artistic 1 0", "licenses artistic license 1 0"),
    ("artistic-2", "artistic", "artistic licen[sc]e(?: ?version| ?v)? ?2(?: 0)?", "artistic 2 0", "licenses artistic license 2 0"),
    ("ofl-1.1", "font", "(?:sil )?open font licen[sc]e(?: ?version| ?v)?(?: ?1 1)?", "ofl 1 1", "licenses ofl 1 1"),
    ("odbl-1", "data", "open (?:data commons open )?database licen[sc]e", "odbl 1 0", "licenses odbl 1 0"),
    ("odc-by-1", "data", "open data commons attribution licen[sc]e", "odc by 1 0", "licenses by 1 0"),
    ("pddl-1", "domain", "public domain dedication and licen[sc]e", "pddl 1 0", "licenses pddl 1 0"),
    ("ogl-3", "government", "open government licen[sc]e(?: ?version| ?v)?(?: ?3(?: 0)?)?", "ogl uk 3 0", "open government licence version 3"),
    ("python-2", "python", "python software foundation licen[sc]e(?: ?version| ?v)?(?: ?2)?", "(?:python|psf) 2 0", "licenses python 2 0"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql", "licenses postgresql"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms pl", "licenses ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "ms rl", "licenses ms rl"),
    ("nc-research", "research", "for (?:non ?commercial )?research (?:purposes|use) only", "licenseref research", "licenses research only"),
    ("all-rights-reserved", "reserved", "all rights reserved", "licenseref all rights reserved", "rights reserved html"),
]
GRANT = "(?:licen[sc]ed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of )?(?:the )?"
#: Form, priority, confidence, keyword of its own and pattern; identifiers count in a statement only, paths in a link.
FORMS = [
    ("tag", 4, 1.0, "", "{tag}"),
    ("link", 3, 0.95, "http", "{link}"),
    ("grant", 2, 0.9, "under", GRANT + "{name}"),
    ("name", 1, 0.7, "", "{name}"),
]
GRANTED = "permission is hereby granted free of charge to any person obtaining a copy of this software and(?: associated documentation files)?"
#: The rest of a notice: what comes before its last words and before the next notice of the kind.
SAME_NOTICE = "(?:(?!redistribution and use|possibility of such damage).)*?"
SAME_GRANT = "(?:(?!hereby granted|furnished to do so).)*+"
REDISTRIBUTION = ("redistribution and use(?: of this software)? in source and binary forms with or without modification are permitted"
                  " provided that the following conditions are met")
#: Label, keyword and wording; where one license's words begin another's, the longer match wins.
NOTICES = [
    *[(f"{label}-{version.replace(' ', '.')}", "general public", f"(?:gnu {name} public licen[sc]e{PUBLISHED} version {version}{end}|version {version}{end}"
       f"(?: or(?: at your option)? any later version)? of the gnu {name} public licen[sc]e)")
      for label, name, version, end in [("gpl", "general", "1", "(?: 0)?"), ("gpl", "general", "2", "(?: 0)?"), ("gpl", "general", "3", "(?: 0)?"),
                                        ("lgpl", "(?:library|lesser) general", "2", "(?: 0)?"), ("lgpl", "(?:library|lesser) general", "2 1", ""),
                                        ("lgpl", "lesser general", "3", "(?: 0)?"), ("agpl", "affero general", "3", "(?: 0)?")]],
    *[(f"gfdl-1.{n}", "free documentation", f"gnu free documentation licen[sc]e{PUBLISHED} version 1 {n}") for n in (2, 3)],
    ("mit", "hereby granted", GRANTED),
    ("mit-0", "hereby granted", GRANTED + SAME_GRANT + "furnished to do so the software is provided as is"),
    ("bsd-2-clause", "redistribution and use", REDISTRIBUTION),
    ("bsd-1-clause", "redistribution and use", REDISTRIBUTION + "(?: 1)? redistributions of source code must retain the above copyright notice"
     " this list of conditions and the following disclaimer this software is provided"),
    ("bsd-3-clause", "redistribution and use", f"{REDISTRIBUTION}{SAME_NOTICE}endorse or promote products"),
    ("bsd-4-clause", "redistribution and use", f"(?>{REDISTRIBUTION}{SAME_NOTICE}advertising materials mentioning features){SAME_NOTICE}"
     "endorse or promote products derived from this software"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
     " provided that the above copyright notice"),
    ("0bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
     " the software is provided"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"
     " and without a written agreement is hereby granted"),
    ("bsl-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
     " accompanying documentation covered by this license"),
    ("zlib", "permission is granted", "permission is granted to anyone to use this software for any purpose including commercial applications and to"
     " alter it and redistribute it freely"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


class Rule(NamedTuple):
    label: str
    form: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: re.Pattern


def _pattern(text: str, between: str = r"[\W_]") -> re.Pattern:
    # What follows a blank is always a letter or digit, so a run is never given back.
    text = text.replace(" ?", f"{between}*+").replace(" ", f"{between}++")
    return re.compile(rf"(?<![^\W_])(?:{text})(?![^\W_])", re.DOTALL)


#: A link ends where the next one begins.
LINK = re.compile(r"https?(?:(?!https?:)[^\s<>\"'])*+")
#: A statement gives one identifier or several, joined by words or signs, as the value of a field or after a grant.
FIELD = r"licen[sc]es?(?:[\W_]identifier)?[\"']?\s*+[:=](?:[\s\"'(\[{-]*+(?:type|text|name|id)[\"']?\s*+[:=])?"
IDENTIFIER = r"[\s\"'(\[{-]*+[a-z0-9][a-z0-9.+-]*+"
JOINED = r"[\"')\]]*+\s*+(?:[,/|]|(?:and|or|with)(?![^\W_]))"
STATEMENT = re.compile(rf"(?:{FIELD}|{GRANT.replace(' ', r'[\W_]++')}){IDENTIFIER}(?:{JOINED}{IDENTIFIER})*+")
PLACES = {"link": LINK, "tag": STATEMENT}
RULES = [Rule(label, form, priority, confidence, (own, keyword) if own else (keyword,),
              _pattern(around.format(name=name, tag=tag, link=link), r"(?:[^\w\s<>\"']|_)" if form == "link" else r"[\W_]"))
         for form, priority, confidence, own, around in FORMS
         for label, keyword, name, tag, link in LICENSES]
RULES += [Rule(label, "notice", 3, 0.95, (keyword,), _pattern(wording)) for label, keyword, wording in NOTICES]
#: Keywords of several words, which a line break or comment sign may part.
PARTED = {word: re.compile(word.replace(" ", r"[\W_]++")) for rule in RULES for k in rule.keywords for word in k.split("|") if " " in word}
BASE = [(label, phrase.split()[-1], re.compile(rf"(?:(?<={GAP})|^){f'{GAP}+'.join(phrase.split())}(?={GAP}|$)"))
        for phrase, label in PHRASES.items()]


def detect(text: str) -> list[tuple[int, int, int, float, str, str]]:
    """Detections that survive suppression: start, end, priority, confidence, label, form.

    ``text`` has its letters A to Z in lower case.
    """
    present: dict[str, bool] = {}
    places: dict[str, list[tuple[int, int]]] = {}
    found = []
    for rule in RULES:
        for k in rule.keywords:
            if k not in present:
                present[k] = any(PARTED[word].search(text) if word in PARTED else word in text for word in k.split("|"))
        if not all(present[k] for k in rule.keywords):
            continue
        if rule.form in PLACES and rule.form not in places:
            places[rule.form] = [m.span() for m in PLACES[rule.form].finditer(text)]
        for m in rule.pattern.finditer(text) if places.get(rule.form, True) else ():
            start, end = m.span()
            if rule.form in PLACES:
                # The last place that begins before the match; places do not overlap.
                begin, past = places[rule.form][max(0, bisect_right(places[rule.form], (start, len(text))) - 1)]
                if not begin <= start < past:
                    continue
                start = begin if rule.form == "link" else start
            found.append((start, end, rule.priority, rule.confidence, rule.label, rule.form))
    return suppress(found)


def suppress(found: list[tuple]) -> list[tuple]:
    """Drop detections inside another of higher priority, or of equal priority and greater length."""
    kept: list[tuple] = []
    # Of one priority, what contains a detection sorts before it.
    for level in sorted({d[2] for d in found}, reverse=True):
        here = sorted((d for d in found if d[2] == level), key=lambda d: (d[0], -d[1], d[4]))
        higher = sorted(kept)
        at, reach, own = 0, -1, -1
        for d in here:
            while at < len(higher) and higher[at][0] <= d[0]:
                reach, at = max(reach, higher[at][1]), at + 1
            if d[1] > reach and d[1] > own:
                kept.append(d)
            own = max(own, d[1])
    return sorted(kept)


def scan_licenses(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and detections of every row's whole text.

    Returns the key, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` of those (null without any),
    ``base_labels`` and ``labels`` (comma-joined, empty without any), ``score``
    (confidence of the best detection, 0 without any) and ``detections``.  A
    null text counts as empty, repeated rows each get a row, and other columns
    are not read.
    """
    def scan(raw: str) -> tuple:
        low = raw.encode().lower().decode()
        starts, base = [], set()
        for label, keyword, pattern in BASE:
            if keyword in low:
                places = [m.start() for m in pattern.finditer(low)]
                if places:
                    base.add(label)
                    starts += places
        starts.sort()
        firsts = (len(WORD.findall(low, 0, starts[0])), len(WORD.findall(low, 0, starts[-1]))) if starts else (None, None)
        found = detect(low)
        score = max([1.0 if starts else 0.0, *(d[3] for d in found)])
        return (len(WORD.findall(raw)), len(starts), *firsts, ",".join(sorted(base)), ",".join(sorted(base | {d[4] for d in found})), score,
                [{"first": d[0], "last": d[1], "label": d[4], "form": d[5]} for d in found])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    return map_texts(rows, text, [key], "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
                     " score double, detections array<struct<first:long,last:long,label:string,form:string>>",
                     lambda: lambda texts: dict(zip(names, zip(*map(scan, texts)))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of each document, to keep text whose terms forbid its use out of training."""
    return scan_licenses(spark.read.parquet(os.path.join(folder, "documents.parquet")))
