"""Document fingerprints that follow the order of the text, by Order MinHash.

A text is read as short pieces, ``K`` of which in a row are a k-mer,
and the i-th occurrence of a k-mer counts as a k-mer of its own.  Hashes deal
the k-mers into ``SLOTS`` slots.  Each slot selects the two k-mers of smallest
hash and hashes them in the order in which they stand in the text, so moved
passages change a fingerprint as well as replaced ones.

Pieces end at certain characters, and not at a fixed distance from the piece
before, so an inserted character changes only the piece it stands in, also in
text without spaces.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3
SLOTS_LOG2 = 6
#: Characters that end a piece, as do spaces and a length of twelve.  From U+0E00 on, where most scripts
#: write no spaces between words, every character is a piece.
ENDS = r"\nbgkpvzBGKPVZ05\x{0E00}-\x{10FFFF}"
PIECE = rf"[^ {ENDS}]{{0,11}}[^ ] *| +"
#: A k-mer is one long: its hash above, its place in the text in the low bits.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
#: Ranges of keys by quantile; within one, keys are dealt out evenly by value.
CELLS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for all its uses."""
    return F.transform(F.array(value), body)[0]


def _hash(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _steps(n: Column) -> Column:
    """The numbers from 0 to below n."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _number_repeats(again: Column) -> Column:
    """Give the second, third, ... occurrence of each k-mer a hash of its own."""
    heads = F.filter(_steps(F.size(again)), lambda i: (i == 0) | (_hash(F.get(again, i - 1)) != _hash(F.get(again, i))))
    return _let(heads, lambda at: F.flatten(F.transform(at, lambda begin, j: F.transform(
        F.sequence(begin, F.coalesce(F.get(at, j + 1), F.size(again)) - 1),
        lambda i: _packed(F.xxhash64(_hash(F.get(again, i)), i - begin), F.get(again, i).bitwiseAND(F.lit(PLACE)))))))


def _slot(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - SLOTS_LOG2)


def _select(kmers: Column) -> Column:
    """One value for each filled slot: slot number above, hash of its two smallest k-mers in text order below."""
    heads = F.filter(_steps(F.size(kmers)), lambda i: (i == 0) | (_slot(F.get(kmers, i - 1)) != _slot(F.get(kmers, i))))

    def value(i: Column) -> Column:
        a, b = F.get(kmers, i), F.get(kmers, i + 1)
        swapped = a.bitwiseAND(F.lit(PLACE)) > b.bitwiseAND(F.lit(PLACE))
        pair = (F.when(b.isNull() | (_slot(a) != _slot(b)), F.xxhash64(_hash(a)))
                .when(swapped, F.xxhash64(_hash(b), _hash(a))).otherwise(F.xxhash64(_hash(a), _hash(b))))
        return F.shiftleft(_slot(a), 32).bitwiseOR(pair.bitwiseAND(F.lit(0xFFFFFFFF)))

    return F.transform(heads, value)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of at most ``2 ** SLOTS_LOG2`` longs; empty for an empty text."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    kmers = _let(pieces, lambda u: F.transform(
        _steps(F.when(F.size(u) > 0, F.greatest(F.size(u) - (K - 1), F.lit(1))).otherwise(0)),
        lambda i: _packed(F.xxhash64(*[F.get(u, i + k) for k in range(K)]), i)))

    def choose(s: Column) -> Column:
        is_new = lambda x, i: (i == 0) | (_hash(F.get(s, i - 1)) != _hash(x))
        repeats = _let(F.filter(s, lambda x, i: ~is_new(x, i)), _number_repeats)
        return _let(F.sort_array(F.concat(F.filter(s, is_new), repeats)), _select)

    return _let(F.sort_array(kmers), choose)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts that stands in both in the same order, from their fingerprints.

    Slots agree about as often as the square of the k-mers' Jaccard
    similarity J; two texts of equal length with a share s in common have
    J = s / (2 - s).
    """
    slots = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    jaccard = F.sqrt(F.size(F.array_intersect(a, b)) / slots)
    return F.when(slots == 0, 1.0).otherwise(2 * jaccard / (1 + jaccard))


def as_text(print_: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), ".")


def _ranges(rows: DataFrame, key: str, tie: str) -> Column:
    """Number of the range that a row falls in; ranges rise with the key, then with the hash ``tie``, and hold about equally many rows.

    A key on which several quantiles fall has ranges of its own, by hash, as have null keys.
    """
    edges = rows.agg(F.percentile_approx(key, [i / CELLS for i in range(CELLS + 1)], 10_000)).first()[0] or [0]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_cell = max(1, -(-partitions // CELLS))
    crowded = {e: (n - 1) * per_cell for e, n in Counter(edges).items() if n > 1}
    edges = sorted(set(edges))
    bounds = F.array(*[F.lit(e) for e in edges])
    cell = F.least(F.greatest(F.size(F.filter(bounds, lambda e: e <= F.col(key))) - 1, F.lit(0)), F.lit(max(0, len(edges) - 2)))
    low, high = F.get(bounds, cell).cast("double"), F.coalesce(F.get(bounds, cell + 1), F.get(bounds, cell) + 1).cast("double")
    part = F.least(F.greatest(F.floor((F.col(key) - low) / (high - low) * per_cell), F.lit(0)), F.lit(per_cell - 1))
    apart, splits = F.lit(0), F.when(F.col(key).isNull(), partitions)
    for e, n in crowded.items():
        apart = apart + (F.col(key) >= e).cast("int") + (F.col(key) > e).cast("int")
        splits = splits.when(F.col(key) == e, n)
    by_hash = F.shiftright((F.shiftright(tie, 32) + (1 << 31)) * splits.otherwise(1), 32)
    return F.coalesce(((cell * per_cell + part) * (2 * CELLS + 1) + apart).cast("long"), F.lit(-1)) * (1 << 24) + by_hash


def with_next(rows: DataFrame, key: str, text: str, columns: list[str], computed: dict[str, Column] | None = None) -> DataFrame:
    """Append ``next_<column>`` of the row with the next smaller integer key; after the smallest comes the largest.

    Rows are dealt to key ranges, and the first row of each range also goes to
    the range before it, so no range needs the others.  Rows of equal key
    follow each other by a hash of the text; null keys come last.  ``computed``
    adds columns, once for each row, that ``columns`` may name.
    """
    hashed = rows.withColumn("tie", F.xxhash64(text))
    dealt = hashed.withColumn("range", _ranges(hashed, key, "tie"))
    firsts = dealt.groupBy("range").agg(F.max(F.struct(key, "tie")).alias("first")).orderBy(F.desc("range")).collect()
    # One row for each range, of which there are about as many as shuffle partitions.
    guests = rows.sparkSession.createDataFrame(
        [(*firsts[i]["first"], firsts[i - 1]["range"]) for i in range(len(firsts))], "guest_key long, guest_tie long, guest_range long")
    # Of equal rows one is enough.
    visiting = (dealt.join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("guest_key")) & (F.col("tie") == F.col("guest_tie")))
                .groupBy("guest_range").agg(F.first(F.struct(*hashed.columns)).alias("row"))
                .select("row.*", F.col("guest_range").alias("range"), F.lit(True).alias("guest")))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last(key), F.desc("tie"), text)
    both = dealt.withColumn("guest", F.lit(False)).unionByName(visiting).withColumns(computed or {})
    return (both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter(~F.col("guest")).drop("range", "guest", "tie"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, its edited text and compare it with both that and the next document.

    The edited text has the document's last third replaced by the beginning of
    the next document in falling order of ``doc_id``.  A null text counts as
    empty; two empty texts are alike.
    """
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows, "doc_id", "text", ["text", "print"], {"print": fingerprint(F.col("text"))})
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print",
                       F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    rows = rows.withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))
