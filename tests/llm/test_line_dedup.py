"""Dropping of common lines against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

from costforest.llm.line_dedup import documents_without_common_lines, drop_common_lines

WHITE = " \t\n\v\f\r"


def plain_key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain_result(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Key, remaining text, lines, dropped lines and digest of each row."""
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(plain_key(line)) >= 20:
                holders.setdefault(plain_key(line), set()).add(-1 if i is None else i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        goes = lambda k: len(holders.get(k, ())) >= 3 and max(holders[k]) != (-1 if i is None else i)
        left = "\n".join(line for line in lines if not goes(plain_key(line)))
        found.append((i, left, len(lines), sum(goes(plain_key(line)) for line in lines), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(found, key=repr)


def test_common_lines_go_from_all_documents_but_one(spark, tmp_path):
    rng = random.Random(4)
    common = ["All rights reserved by us", "Été à la plage, encore", "été à la plage, encore", "nineteen characters", "exactly twenty chars", "", "日本語" * 7]
    line = lambda: rng.choice(WHITE.replace("\n", "")) * rng.randrange(3) + rng.choice([str.upper, str.lower, str])(rng.choice(common)) + " " * rng.randrange(2)
    rows = [(i, "\n".join(line() if rng.random() < 0.5 else f"a line of its own, number {rng.randrange(300)}" for _ in range(rng.randrange(9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "\n".join([common[0]] * 20_000)), (204, "y" * 300_000)]
    # Repeated rows, another text under a known id, and rows without an id.
    rows += rows[:10] + [(3, "All rights reserved by us\nanother text")] + [(None, "only unnamed rows hold this line\r"), (None, "only unnamed rows hold this line")] * 2
    df = spark.createDataFrame([(*r, "d", 1) for r in rows], "doc_id long, text string, digest string, row int").repartition(4)
    got = drop_common_lines(df)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_result(rows)
    assert drop_common_lines(df.limit(0)).collect() == []
    df.write.parquet(str(tmp_path / "documents.parquet"))
    counted = documents_without_common_lines(spark, str(tmp_path))
    assert counted.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, counted.collect()), key=repr) == sorted(((i, *rest) for i, _, *rest in plain_result(rows)), key=repr)
