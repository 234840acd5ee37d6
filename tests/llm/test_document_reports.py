"""Reports over a folder's documents against plain Python.  All texts, items and labels are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costforest.llm import decontamination, language_id, licenses, packing, suffix_dedup, token_counts, toxicity

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
LANGUAGES = {"aa": "abcdei", "bb": "uvwxyz"}


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def is_held_out(key: int) -> bool:
    return zlib.crc32(str(key).encode()) % 5 == 0


@pytest.fixture(scope="module")
def items() -> dict[str, str | None]:
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("opqrst", k=4)) for _ in range(n))
    return {"q1": prose(25), "q2": prose(12), "q3": "short item", "q4": "", "q5": None, "q10": prose(10)}


@pytest.fixture(scope="module")
def texts(items) -> dict[int, str | None]:
    rng = random.Random(4)
    found: dict[int, str | None] = {0: None, 1: "", 2: "?!", 3: "Short  ITEM", 4: items["q1"], 5: "Under the MIT License. CC BY-NC, under the mit license",
                                    6: "Apache License, Version 2.0 " * 3, 7: "é ß 漢字 \U0001f600 <|endoftext|>"}
    for i in range(8, 90):
        language = list(LANGUAGES)[i % 2]
        body = ["".join(rng.choices(LANGUAGES[language], k=rng.randint(2, 7))) for _ in range(rng.choice([5, 60, 300]))]
        if i % 6 == 0:
            body[3:3] = items["q1"].split()[i % 9:i % 9 + 14]
        if i % 7 == 0:
            body.append(items["q10"].upper())
        if i % 4 == 0:
            body.append("vile slur")
        found[i] = " ".join(body)
    return found


def write_folder(spark, path, texts, items, flipped: bool = False) -> str:
    """Tables of a folder; ``flipped`` gives rows held out from training the opposite labels."""
    turned = lambda i: flipped and is_held_out(i)
    rows = [(i, t, list(LANGUAGES)[(i + turned(i)) % 2] if i > 7 else None, "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    marks = [(i, 1, int((i % 4 == 0) != turned(i))) for i in texts if i > 7]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), texts, items)


@pytest.fixture(scope="module")
def flipped(spark, texts, items, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("flipped"), texts, items, flipped=True)


def by_id(df) -> dict[int, dict]:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_contamination_counts_words_inside_item_windows(spark, folder, texts, items):
    got = by_id(decontamination.document_contamination(spark, folder))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        mine, hit, seen = words(text), set(), set()
        for item, body in items.items():
            theirs = words(body)
            width = min(10, len(theirs))
            for k in range(len(theirs) - width + 1 if theirs else 0):
                for a in range(len(mine) - width + 1):
                    if mine[a:a + width] == theirs[k:k + width]:
                        hit.update(range(a, a + width))
                        seen.add(item)
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        assert got[i] == {"doc_id": i, "n_words": len(mine), "n_hit": len(hit), "n_items": len(seen), "items_sha256": digest, "contaminated": bool(hit)}
    assert sum(r["contaminated"] for r in got.values()) > 10


def test_license_places_equal_a_search_at_every_word(spark, folder, texts):
    got = by_id(licenses.document_licenses(spark, folder))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        mine = words(text)
        places = [(a, label) for phrase, label in PHRASES.items() for a in range(len(mine)) if mine[a:a + len(phrase.split())] == phrase.split()]
        starts, base = [a for a, _ in places], sorted({label for _, label in places})
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(mine), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(base) and set(base) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert got[5]["n_base"] == 3 and got[6]["n_base"] == 3


def test_repeated_bytes_equal_a_count_of_all_windows(spark, folder, texts):
    got = by_id(suffix_dedup.repeated_bytes(spark, folder))
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = defaultdict(int)
    for b in bodies.values():
        for a in range(len(b) - 199):
            seen[b[a:a + 200]] += 1
    for i, b in bodies.items():
        gone = np.zeros(len(b) + 1, bool)
        for a in range(len(b) - 199):
            if seen[b[a:a + 200]] > 1:
                gone[a:a + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest())
        assert got[i]["n_spans"] == int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_packing_holds_every_token_with_little_padding(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    counts = by_id(token_counts.document_token_counts(spark, folder))
    for i, t in texts.items():
        assert counts[i] == {"doc_id": i, "n_bytes": len((t or "").encode()), "n_tokens": len(ids[i]) - 1, "over_limit": len(ids[i]) - 1 > 2048}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert r["ids_crc32"] == zlib.crc32(part.tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    ends = lambda parts: [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
    assert pieces.keys() == texts.keys() and all([a for a, _ in sorted(p)] == ends(p)[:-1] and ends(p)[-1] == len(ids[i]) for i, p in pieces.items())
    assert all([a for a, _ in sorted(p)] == ends(p)[:-1] and ends(p)[-1] <= 4096 for p in sequences.values())
    total = sum(map(len, ids.values()))
    padded = sum(min(4096, 1 << (ends(p)[-1] - 1).bit_length()) for p in sequences.values())
    assert padded <= 1.1 * total + 4096


@pytest.mark.parametrize("report, columns", [(language_id.document_languages, ["lang_pred", "score"]), (toxicity.document_toxicity, ["score", "predicted"])])
def test_held_out_labels_teach_nothing(spark, folder, flipped, texts, report, columns):
    got, other = by_id(report(spark, folder)), by_id(report(spark, flipped))
    assert got.keys() == texts.keys() and all(r["held_out"] == is_held_out(i) and 0 <= r["score"] <= 1 for i, r in got.items())
    assert all(got[i][c] == pytest.approx(other[i][c]) for i in texts for c in columns)


def test_languages_of_held_out_documents_are_found(spark, folder):
    got = by_id(language_id.document_languages(spark, folder))
    assert [got[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3
    assert all(r["lang_pred"] == list(LANGUAGES)[i % 2] for i, r in got.items() if i > 7 and r["held_out"])
