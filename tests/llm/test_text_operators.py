"""Every text operator against a brute-force version, and on odd rows.  All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from costforest.llm import (
    chunk_dedup, decontamination, language_id, licenses, ngram_join, order_minhash, packing, suffix_dedup, token_counts, toxicity, word_bpe)
from costforest.llm.spans import merge_spans
from costforest.llm.suffix_array import repeated_windows, suffix_array

SYLLABLES = "an be ti on re la de que sch ung är né ción the of and".split()
SCHEMA = "doc_id long, text string, lang string, n_bytes long, spans string, key string, row string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    found: dict[int, str | None] = {i: prose(rng, rng.randint(1, 300)) for i in range(60)}
    passage = prose(rng, 70)
    for i in range(60, 70):
        found[i] = f"{prose(rng, 40)} {passage} {prose(rng, 40)}"
    for i in range(70, 80):
        words = found[3].split() if len(found[3].split()) > 100 else passage.split()
        words[rng.randrange(len(words))] = "edited"
        found[i] = " ".join(words)
    return found | {80: None, 81: "", 82: " \n\t ", 83: "x" * 5000, 84: found[60], 85: found[60], 86: "日本語 <|endoftext|> it's 'll", 87: "one two"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns whose names operators use themselves.
    return spark.createDataFrame([(k, t, "xx", -1, "s", "k", "r") for k, t in texts.items()], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def spec():
    return word_bpe.read_spec()


def test_token_counts_equal_the_library(documents, texts, spec):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(documents, spec, limit=100).collect()}
    for k, t in texts.items():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[k]["n_tokens"], got[k]["n_bytes"], got[k]["over_limit"]) == (n, len((t or "").encode()), n > 100)
    odd = ["'s", "'stuff it's we're we'r we'rx 'll 'lx ''s !'s '' x'", "Ünï ²³½ × «x» ªº", "a\tb\r\nc\x00d\x1fe\x85f\xa0g", "İ ΣΑΣ ﬁ é",
           "123 a1b2", "Ⱥx ẞ ŉ", "r'r 're' 'vé _a_b", "😀😀 hi😀"]
    assert [x.tolist() for x in word_bpe.load(spec).ids(odd)] == [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_packing_places_every_id_once_within_all_limits(documents, texts, spec):
    limits = packing.Limits(256, 6, 200)
    rows = packing.pack_examples(documents.withColumn("question", F.lit("what is it")), spec, prompt="question", limits=limits, with_ids=True).collect()
    tokenizer = word_bpe.load(spec)
    head = tokenizer.ids(["what is it"])[0].tolist()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
    for k, t in texts.items():
        parts = sorted(pieces[k], key=lambda r: r["start"])
        assert [i for r in parts for i in r["ids"]] == head + tokenizer.ids([t or ""])[0].tolist() + [2]
        assert [r["start"] for r in parts] == [sum(r["length"] for r in parts[:i]) for i in range(len(parts))]
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(r["length"] for r in parts[:i]) for i in range(len(parts))]
        assert sum(r["length"] for r in parts) <= 256 and len(parts) <= 6 and sum(r["loss_tokens"] for r in parts) <= 200


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return frozenset([tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else []))


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.group_similar_texts(documents).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_tiles_report_similar_sets_of_other_components():
    pack = lambda *x: np.array(x, np.uint64).view(np.uint8).reshape(-1, 8)[:, 8 - ngram_join.DIGEST:].tobytes()
    big = [i << 40 for i in range(1, 9)]
    queries, others = [(1, 1, pack(*big[:4])), (2, 2, pack(*big[4:]))], [(3, 3, pack(*big[:3])), (4, 1, pack(*big[:4])), (5, 5, pack(*big[:2]))]
    assert ngram_join.tile_links(queries, others, 75) == [(1, 3)]


def test_repeated_strings_equal_a_count_of_all_windows(documents, texts):
    count = collections.Counter()
    data = {k: (t or "").encode() for k, t in texts.items()}
    for b in data.values():
        count.update(b[i:i + 200] for i in range(len(b) - 199))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(documents).collect()}
    for k, b in data.items():
        gone = merge_spans((i, i + 200) for i in range(len(b) - 199) if count[b[i:i + 200]] > 1)
        edges = [0, *[e for s in gone for e in s], len(b)]
        kept = b"".join(b[x:y] for x, y in zip(edges[::2], edges[1::2]))
        assert (got[k]["n_removed"], got[k]["n_spans"], got[k]["kept_sha256"]) == (len(b) - len(kept), len(gone), hashlib.sha256(kept).hexdigest())
    assert sum(r["n_removed"] for r in got.values()) > 5000


def test_a_common_line_in_other_surroundings_does_not_gather_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 20)
    rng = random.Random(8)
    line, passage = prose(rng, 60)[:150], prose(rng, 80)[:230]
    texts = [f"{prose(rng, 60)} {line} {prose(rng, 60)}" for _ in range(60)] + [f"{prose(rng, 60)}|{passage}|{prose(rng, 60)}" for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(4).checkpoint()
    repeated = suffix_dedup._anchors(rows).groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    assert repeated.filter("n >= 60").count() > 0
    sent = suffix_dedup._candidates(rows, repeated).filter("bytes is not null")
    assert sent.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 20
    count = collections.Counter(t.encode()[i:i + 200] for t in texts for i in range(len(t.encode()) - 199))
    got = {r["row"]: r["n_removed"] for r in suffix_dedup.remove_repeated_strings(rows, "row").collect()}
    for k, b in enumerate(t.encode() for t in texts):
        assert got[k] == sum(y - x for x, y in merge_spans((i, i + 200) for i in range(len(b) - 199) if count[b[i:i + 200]] > 1))
    assert sum(got.values()) >= 40 * 230


def test_suffix_arrays_and_shards(monkeypatch):
    rng = random.Random(1)
    data = np.frombuffer(bytes(rng.choice(b"abc") for _ in range(800)), np.uint8)
    assert suffix_array(data, len(data)).tolist() == sorted(range(800), key=lambda i: data[i:].tobytes())
    for alphabet in (b"ab", b"a", b"\0a"):
        parts = [bytes(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(6)]
        count = collections.Counter(s[i:i + 9] for s in parts for i in range(len(s) - 8))
        assert [x.tolist() for x in repeated_windows(parts, 9)] == [[count[s[i:i + 9]] > 1 for i in range(len(s) - 8)] for s in parts]
    # One anchor whose stretches fill several shards.
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 200)
    core = bytes(rng.randrange(97, 120) for _ in range(210))
    stretches = [bytes([65 + i]) * 30 + core + bytes([75 + i]) * 30 for i in range(9)]
    shard = suffix_dedup.Shard()
    for i, body in enumerate(stretches):
        shard.add(7, (i, 1000, 1000 + len(body)), body)
    shard.close_anchor()
    shard.search()
    found = {i: merge_spans((a, b) for row, a, b in shard.spans if row == i) for i in range(9)}
    assert found == {i: [(1030, 1240)] for i in range(9)}


def test_benchmark_passages_equal_a_search_at_every_word(spark, documents, texts):
    rng = random.Random(9)
    items = {"a": " ".join(texts[62].split()[45:70]), "b": "One, TWO", "c": prose(rng, 30), "d": None, "e": "!?", "f": texts[62],
             None: " ".join(texts[61].split()[-14:])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = collections.defaultdict(set)
    for k, t in items.items():
        w = decontamination.words_of(t)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(k)
    for block in (1 << 25, 100):
        spark_rows = decontamination.find_benchmark_passages(documents, benchmark, block_chars=block).collect()
        for r in spark_rows:
            w, hit, found = decontamination.words_of(texts[r["doc_id"]]), set(), set()
            for p, names in windows.items():
                for i in range(len(w) - len(p) + 1):
                    if tuple(w[i:i + len(p)]) == p:
                        hit |= set(range(i, i + len(p)))
                        found |= names
            assert {i for s in r["spans"] for i in range(s["first"], s["last"])} == hit
            assert r["items"] == sorted(found - {None}) and r["n_words"] == len(w)


def test_chunks_follow_the_content_and_keep_the_first_copy(documents):
    rng = random.Random(2)
    body = prose(rng, 400).encode()
    a, b = ({data[x:y] for _, x, y in chunk_dedup.chunks(data)} for data in (body, b"inserted " + body))
    assert len(a & b) >= len(a) - 2
    got = {r["doc_id"]: r for r in chunk_dedup.drop_repeated_chunks(documents).collect()}
    assert got[60]["n_removed"] == 0 < got[60]["n_repeated"]
    assert got[84]["n_removed"] == got[84]["n_bytes"] and got[84]["text"] == ""
    assert all(got[i]["n_removed"] > 150 for i in range(61, 70)) and got[80]["n_bytes"] == 0


def test_fingerprints_compare_with_the_edited_and_the_next_text(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in order_minhash.document_fingerprints(spark, str(tmp_path)).collect()}
    keys = sorted(texts, reverse=True)
    for k, after in zip(keys, keys[1:] + keys[:1]):
        t, following = texts[k] or "", texts[after] or ""
        edited = t[:len(t) - len(t) // 3] + following[:len(t) // 3]
        assert (got[k]["n_chars"], got[k]["edited_sha256"]) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[k]["near_edited"] <= 1
    long_ = [k for k in range(60) if len(texts[k]) > 600]
    assert all(got[k]["near_edited"] > 0.4 for k in long_)
    assert got[84]["fingerprint"] == got[85]["fingerprint"] == got[60]["fingerprint"] and got[85]["near_next"] == 1
    moved = " ".join(texts[long_[0]].split()[::-1])
    a, b = spark.createDataFrame([(texts[long_[0]],), (moved,)], "t string").select(order_minhash.fingerprint(F.col("t")).alias("p")).collect()
    assert len(set(a["p"]) & set(b["p"])) < len(a["p"]) / 4


def test_license_rules_and_phrases(spark):
    rows = ["Released under the MIT License. Under the mit-license!", "SPDX-License-Identifier: GPL-2.0-or-later", None, "under theMIT license",
            "see https://creativecommons.org/licenses/by-nc-sa/4.0/", "GNU Lesser General Public License version 2.1", "cc by nc 4.0"]
    got = [r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).orderBy("doc_id").collect()]
    assert [r["labels"] for r in got] == ["mit", "gpl-2", "", "", "cc-by-nc-sa", "lgpl-2.1", "cc-by-nc"]
    assert [r["base_labels"] for r in got] == ["mit", "", "", "", "", "", "cc-by-nc"]
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["n_words"]) == (2, 1, 5, 9)
    inner, outer, higher = (5, 9, 1, .7, "a", "name"), (0, 12, 1, .7, "b", "name"), (4, 20, 2, .9, "c", "grant")
    assert licenses.suppress([inner, outer, higher]) == [outer, higher]


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    make = {"aa": "ka lo mi ru".split(), "bb": "sch ung ein keit".split()}
    rows = [(i, lang, " ".join("".join(rng.choices(make[lang], k=3)) for _ in range(30))) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    rows += [(200, None, "kalomi"), (201, "aa", None), (202, "bb", "12 !?"), (None, "aa", "kalomi ruka")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(documents, *language_id.train(documents)).collect()}
    assert all(got[k] == lang for k, lang, _ in rows[:200])
    assert (got[200], got[201], got[202]) == ("aa", "und", "und")
    empty = documents.limit(0)
    assert {r["lang_pred"] for r in language_id.identify_languages(documents, *language_id.train(empty)).collect()} == {"und"}


def test_network_gradients_and_accuracy():
    network = toxicity.Network({"aa": 1, "bb": 2, "cc": 3})
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    words, windows, labels = ["aa", "bb", "cc", "zz"], np.array([[0, 1, 2, 3], [3, 1, -1, -1], [2, 2, 0, -1]]), np.array([1, 0, 1])

    def loss():
        odds = network.forward(network.gate_inputs(network.embed(words)), windows)
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    for name, gradient in network.gradients(words, windows, labels).items():
        flat, i = network.p[name].reshape(-1), int(np.argmax(abs(gradient)))
        flat[i] += 1e-3
        above = loss()
        flat[i] -= 2e-3
        below = loss()
        flat[i] += 1e-3
        assert abs((above - below) / 2e-3 - gradient.reshape(-1)[i]) < 2e-3 * max(1, abs(gradient).max())
    rng = random.Random(4)
    rude = ["grumbleface", "stinkpot"]
    made = [(" ".join([prose(rng, 40), *[rng.choice(rude)] * (i % 2), prose(rng, 40)]), i % 2) for i in range(300)]
    scorer = toxicity.Scorer(toxicity.train([t for t, _ in made[:200]], [y for _, y in made[:200]], rounds=1))
    right = [(s >= 0.5) == y for s, (_, y) in zip(scorer.scores([t for t, _ in made[200:]]), made[200:])]
    assert sum(right) >= 95 and 0 <= scorer.scores([""])[0] <= 1


@pytest.mark.parametrize("apply", [
    lambda d, s: token_counts.count_tokens(d, s), lambda d, s: packing.pack_examples(d, s).filter("start = 0"), lambda d, s: licenses.scan_licenses(d),
    lambda d, s: ngram_join.group_similar_texts(d), lambda d, s: suffix_dedup.remove_repeated_strings(d),
    lambda d, s: chunk_dedup.drop_repeated_chunks(d), lambda d, s: order_minhash.with_next(d.select("doc_id", "text"), "doc_id", "text", ["text"])])
def test_empty_tables_and_repeated_rows(documents, spec, apply):
    assert apply(documents.limit(0), spec).count() == 0
    few = documents.filter("doc_id in (62, 80, 81)")
    twice = few.union(few).union(few.withColumn("doc_id", F.lit(None).cast("long")))
    assert apply(twice, spec).select("doc_id").count() == 9
