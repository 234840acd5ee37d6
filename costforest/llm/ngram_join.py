"""Self-join of texts on the Jaccard similarity of their word n-grams, by parity sketches.

Each text's set of shingles is first brought to ``BLOCKS * TOKENS`` tokens, the
minima of as many hash functions; two sets agree in a token as often as their
similarity says.  The tokens are hashed and XORed into a sketch of ``BLOCKS``
parity blocks.  The blocks in which two sketches differ are at most the tokens
in which they do, so two texts with fewer differing tokens than blocks share a
whole block: texts are joined on equal blocks within bands of set size, and
every joined pair is then verified on the full sets.

At similarity 0.75 a pair shares no block with a probability of about 1e-8,
and far less often above that.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm.batches import map_texts, slices
from costforest.llm.components import connected_components
from costforest.llm.hashing import BYTES, maybe_present, mix, powers, presence
from costforest.session import materialize

WORDS = 5
BLOCKS = 48
TOKENS = 4
#: Size bands are this factor wide; a set near the upper edge also joins the next band.
BAND = 4
PERCENT = 75
#: Sets on each side of one comparison task.
TILE = 512
#: Bytes kept of a shingle's hash where sets are compared.
DIGEST = 6
FACTORS = np.random.default_rng(21).integers(0, 1 << 63, BLOCKS * TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data = np.frombuffer("\n".join([*texts, ""]).encode().lower(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    solid = np.flatnonzero(~blank)
    offsets = solid - np.repeat(starts, sizes)
    letters = BYTES[data[solid]] * powers(int(sizes.max()) if len(sizes) else 1)[offsets]
    hashed = mix(np.add.reduceat(letters, np.cumsum(sizes) - sizes)) if len(sizes) else np.zeros(0, np.uint64)
    joined = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for i in range(words):
        joined = (joined + hashed[i:i + len(joined)]) * np.uint64(0xD6E8FEB86659FD93)
    joined = mix(joined)
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    bounds = np.searchsorted(starts, np.concatenate([[0], text_ends]))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = (short + hashed[i]) * np.uint64(0xA0761D6478BD642F)
            out.append(mix(short))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    """One signed long for a whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_blocks(shingles: np.ndarray) -> np.ndarray:
    """Join keys of a set: its parity blocks, for each size band it belongs to."""
    tokens = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(tokens, (shingles[None, i:i + 4096] * FACTORS[:, None]).min(axis=1), out=tokens)
    tokens = mix(tokens + np.arange(len(tokens), dtype=np.uint64))
    blocks = np.bitwise_xor.reduce(tokens.reshape(BLOCKS, TOKENS), axis=1)
    band, edge = 0, BAND
    while edge <= len(shingles):
        band, edge = band + 1, edge * BAND
    bands = [band, band + 1] if len(shingles) * 100 >= edge * PERCENT else [band]
    return np.concatenate([mix(blocks + np.uint64(b)) for b in bands]).view(np.int64)


def sketch_texts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """The key, ``n_shingles``, ``node`` (a hash of the set, null if empty) and ``blocks`` of every row."""
    def make():
        def compute(texts: list[str]) -> dict:
            sets = shingle_sets(texts)
            return {"n_shingles": [len(s) for s in sets], "node": [set_key(s) if len(s) else None for s in sets],
                    "blocks": [parity_blocks(s) if len(s) else [] for s in sets]}
        return compute

    return map_texts(rows, text, [key], "n_shingles long, node long, blocks array<long>", make)


def _sets_of(rows: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """``node`` and ``digests`` (packed shingle hashes) of the given nodes."""
    bitmap = rows.sparkSession.sparkContext.broadcast(presence(nodes, "node", 24))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, text):
                found: dict[int, bytes] = {}
                for s in shingle_sets(texts):
                    node = set_key(s)
                    if len(s) and node not in found and maybe_present(bitmap.value, np.array([node]))[0]:
                        found[node] = s.view(np.uint8).reshape(-1, 8)[:, 8 - DIGEST:].tobytes()
                yield pa.RecordBatch.from_pydict({"node": pa.array(found, pa.int64()), "digests": pa.array(found.values(), pa.binary())})

    sets = rows.select(text).mapInArrow(run, "node long, digests binary")
    return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // DIGEST, 8), np.uint8)
    out[:, 8 - DIGEST:] = np.frombuffer(packed, np.uint8).reshape(-1, DIGEST)
    return out.view(np.uint64).ravel()


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = _unpack(left.as_py()), _unpack(right.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True)) if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) else 0
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.withColumnsRenamed({"node": "a", "digests": "left"}), "a")
              .join(sets.withColumnsRenamed({"node": "b", "digests": "right"}), "b").select("a", "b", "left", "right"))
    return joined.mapInArrow(run, "a long, b long")


def tile_links(queries: list[tuple], others: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Similar pairs of a query and another set, each given as node, component and packed set; none within a component."""
    if not queries or not others:
        return []
    sets = [_unpack(packed) for _, _, packed in queries]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    held = np.concatenate(sets)
    order = np.argsort(held)
    held, owner = held[order], owner[order]
    parts = np.array([part for _, part, _ in queries])
    found = []
    for node, part, packed in others:
        x = _unpack(packed)
        first, last = np.searchsorted(held, x), np.searchsorted(held, x, side="right")
        many = last - first
        hits = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
        common = np.bincount(owner[hits], minlength=len(sets))
        for i in np.flatnonzero((100 * common >= percent * (sizes + len(x) - common)) & (parts != part)):
            found.append((queries[i][0], node))
    return found


def _compare_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Links between the queries and the other sets of every tile (``center``, ``i``, ``j``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, ([], [])

        def close() -> pa.RecordBatch:
            found = tile_links(*held, percent)
            held[0].clear(), held[1].clear()
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for *name, query, node, part, digests in zip(*[c.to_pylist() for c in batch.columns]):
                if name != tile:
                    yield close()
                    tile = name
                held[0 if query else 1].append((node, part, digests))
        yield close()

    tiles = rows.repartition("center", "i", "j").sortWithinPartitions("center", "i", "j")
    return tiles.select("center", "i", "j", "query", "node", "part", "digests").mapInArrow(run, "a long, b long")


def similar_text_links(rows: DataFrame, sketches: DataFrame, text: str, percent: int = PERCENT) -> DataFrame:
    """Links ``a``-``b`` between different sets that join all similar ones into the right components.

    Sets with an equal block form a group.  First every member is compared with
    the group's most central one, which shares the most blocks with others: of
    many edited copies, that is the one nearest to the original.  Then all
    groups of one center are taken together, and members outside the center's
    component are compared with all members, in tiles of about ``TILE`` by
    ``TILE`` sets.  So no pair becomes a row unless it is a link.
    """
    blocks = (sketches.filter("node is not null").dropDuplicates(["node"])
              .select("node", F.explode("blocks").alias("block")))
    shared = blocks.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(blocks.join(shared, "block"), "members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    centers = members.join(weights, "node").groupBy("block").agg(F.max_by("node", "weight").alias("center"))
    placed = materialize(members.join(centers, "block").select("center", "node").distinct(), "regions")
    sets = materialize(_sets_of(rows, text, placed.select("node").distinct()), "sets")
    first = placed.filter("node != center").select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b"))
    links = materialize(_verify(first.distinct(), sets, percent), "links")
    found = connected_components(links)
    placed = placed.join(found, "node", "left").select("center", "node", F.coalesce("component", "node").alias("part"))
    homes = placed.filter("node = center").select("center", F.col("part").alias("home"))
    placed = placed.join(homes, "center").withColumn("query", F.col("part") != F.col("home"))
    tiles = (placed.groupBy("center").agg(F.ceil(F.count_if("query") / TILE).alias("rows"), F.ceil(F.count("*") / TILE).alias("columns"),
                                          F.count("*").alias("n")).filter("rows > 0 and n > 2"))
    open_ = placed.join(tiles, "center").join(sets, "node")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["center", "node", "part", "digests"]
    queries = open_.filter("query").select(*columns, "query", own("rows").alias("i"), every("columns").alias("j"))
    others = open_.select(*columns, F.lit(False).alias("query"), every("rows").alias("i"), own("columns").alias("j"))
    return links.union(_compare_tiles(queries.unionByName(others), percent))


def group_similar_texts(rows: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The key, ``n_shingles`` and ``component_id`` (smallest key linked to it, directly or not) of every row.

    Texts link when their shingle sets have ``percent`` hundredths of their
    union in common.  Null and blank texts have no shingles and link with
    nothing; repeated rows each get a row; other columns are not read.
    """
    sketches = materialize(sketch_texts(rows, key, text), "sketches")
    found = connected_components(similar_text_links(rows, sketches, text, percent))
    placed = (sketches.drop("blocks").join(found, "node", "left")
              .select(key, "n_shingles", F.coalesce("component", "node").alias("part")))
    smallest = placed.filter("part is not null").groupBy("part").agg(F.min(key).alias("component_id"))
    return placed.join(smallest, "part", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_similar_texts(spark.read.parquet(os.path.join(folder, "documents.parquet")))
