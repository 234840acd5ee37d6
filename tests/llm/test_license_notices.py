"""License notices as they stand in source files."""

from __future__ import annotations

import random
import re
import time

import pytest

from costforest.llm import licenses

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice. """
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal in the Software, and to permit persons to whom the
# Software is furnished to do so"""


@pytest.mark.parametrize("text, labels", [
    ("GNU General\n          *          Public License,\n          *          version 2", {"gpl-2"}),
    ("under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License", {"gpl-3"}),
    ("the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License", {"lgpl-2.1"}),
    ("under version 2 of the GNU General Public License.", {"gpl-2"}),
    (MIT + ", subject to the following conditions:", {"mit"}),
    (MIT + '.\n#\n# THE SOFTWARE IS PROVIDED "AS IS"', {"mit-0"}),
    (REDISTRIBUTION, {"bsd-2-clause"}),
    (REDISTRIBUTION + "Neither the name of the author may be used to endorse or promote products derived from this software", {"bsd-3-clause"}),
    (REDISTRIBUTION + "All advertising materials mentioning features must say so. The name may not be used to endorse or promote products"
     " derived from this software", {"bsd-4-clause"}),
    (REDISTRIBUTION * 2 + "endorse or promote products", {"bsd-2-clause", "bsd-3-clause"}),
    (REDISTRIBUTION + "x " * 5000 + "endorse or promote products", {"bsd-3-clause"}),
    (REDISTRIBUTION + "possibility of such damage. We endorse or promote products", {"bsd-2-clause"}),
    ("see https://example.org/licenses\n\nMIT researchers", set()),
    ('{"name": "x", "license": "MIT"}', {"mit"}),
    ('"licenses": [{"type": "MIT"}]', {"mit"}),
    ("license: Apache-2.0", {"apache-2"}),
    ('license = ["MIT", "BSD-3-Clause"]', {"mit", "bsd-3-clause"}),
    ("licensed under GPLv3", {"gpl-3"}),
    ("licensed under the GNU GPL", {"gpl"}),
    ("licensed under the GNU General Public License, as published by the Free Software Foundation, version 2", {"gpl-2"}),
    ("released under the BSD license", {"bsd"}),
    ("released under the 3-clause BSD license", {"bsd-3-clause"}),
    ("the BSD 2-Clause License", {"bsd-2-clause"}),
    ("Licensed under MIT or Apache-2.0.", {"mit", "apache-2"}),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0)", {"mit", "apache-2"}),
    ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
    ("Licensed under the Apache License", {"apache"}),
    ("https://opensource.org/licenses/MIT,https://opensource.org/licenses/ISC", {"mit", "isc"}),
    ("the MIT campus and its ISC, zlib and BSD machines", set()),
])
def test_notices_are_found_by_their_wording(text, labels):
    assert {d[4] for d in licenses.detect(text.lower())} == labels


@pytest.mark.parametrize("part", ["https://opensource.org/licenses/MIT,", "https://example.org/a/b/c/d/e/f,", "license: a-or-b-or-c or ", REDISTRIBUTION,
                                  "advertising materials mentioning features ", "licensed under the "])
def test_time_grows_with_the_text_and_not_faster(part):
    def seconds(size: int) -> float:
        text = (REDISTRIBUTION + part * (size // len(part))).lower()
        begin = time.process_time()
        licenses.detect(text)
        return time.process_time() - begin

    # Quadratic work would take 16 times as long for 4 times the text.
    assert seconds(800_000) < 8 * max(seconds(200_000), 0.05)


def test_phrase_places_equal_a_search_at_every_word(spark):
    rng = random.Random(6)
    words = "under the mit license apache version 2 cc by nc License é".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n* "]) for _ in range(60)) for _ in range(300)]
    texts += [rng.choice(["", "x"]) + phrase + rng.choice(["", "x", "."]) for phrase in licenses.PHRASES for _ in range(6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = 0
    for r in licenses.scan_licenses(rows).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r["doc_id"]].encode().lower().decode())
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
                        if w[i:i + len(phrase.split())] == phrase.split())
        assert (r["n_words"], r["n_base"]) == (len(w), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        found += len(places)
    assert found > 20
