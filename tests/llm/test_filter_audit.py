"""The audit of filter orders against applying the filters in each order.  All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from costforest.llm.filter_audit import audit_filters, document_filter_audit, neighbour_swaps

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(rows: list[tuple[str, set[str], bool, bool]], letters: str) -> dict[tuple, list[int]]:
    """Counts by part, order and step, from rows of part, failed filters, good and toxic."""
    found = {}
    for part in {r[0] for r in rows}:
        removed_by = dict.fromkeys(letters, 0)
        for order in permutations(letters):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[f] += len(gone)
                fails = [r for r in rows if r[0] == part and f in r[1]]
                found[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(r[1] == {f} for r in fails),
                                                     sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return found


def as_table(df) -> dict[tuple, list[int]]:
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in rows}
    assert len(found) == len(rows)
    return found


def test_swaps_visit_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), [tuple(range(n))]
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(n)))


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y", "y", None]), *[rng.choice([True, False, None]) for _ in range(6)]) for _ in range(400)]
    rows += [("clean", *[False] * 6)] + [("bad", *[True] * 6)] * 2
    df = spark.createDataFrame(rows, "source string, A boolean, B boolean, C boolean, D boolean, good boolean, toxic boolean")
    plain = [(r[0] or "", {f for f, x in zip("ABCD", r[1:5]) if x}, bool(r[5]), bool(r[6])) for r in rows]
    assert as_table(audit_filters(df, "source", list("ABCD"), ["good", "toxic"])) == plain_audit(plain, "ABCD")
    assert audit_filters(df.limit(0), "source", list("ABCD"), ["good", "toxic"]).collect() == []


def test_filters_of_documents(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n, kinds: " ".join(f"word{rng.randrange(kinds)}" for _ in range(n))
    texts = [prose(60, 900), prose(60, 9), prose(49, 900), prose(50, 900), "THE " + prose(55, 900), "A" * 40 + " " + prose(55, 900), "costs 5 $ " + prose(60, 900),
             "É" * 90, None, "", " \t\n", "a b " * 60, "x " * 40_000, "Word word " * 30, "a&b"]
    documents = [(i, rng.choice(["s", "t", None, ""]), rng.choice(texts), "k") for i in range(200)]
    documents += documents[:5] + [(None, "s", "unnamed text", "k"), (None, "s", texts[0], "k")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150)]
    spark.createDataFrame(documents, "doc_id long, source string, text string, first string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first: dict[str, int] = {}
    for i, _, text, _ in documents:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    plain = []
    for i, source, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first and (i is None or i > first[text])}
        plain.append((source or "", {f for f, x in fails.items() if x}, *marks.get(i, (False, False))))
    assert as_table(document_filter_audit(spark, str(tmp_path))) == plain_audit(plain, "ABCDE")
