"""Groups of near-duplicate documents: SimHash fingerprints linked at a small Hamming distance.

Linking works on distinct fingerprints, so any number of exact copies counts once:

1. Fingerprints are dealt into shards.  The 64 bits form six blocks; two fingerprints that
   differ in at most four bits agree on at least two whole blocks, so each goes to the fifteen
   shards of its block pairs and every close pair meets in one.  Crowded shards are dealt again
   by three of seven smaller blocks.
2. Inside a shard a vantage-point tree finds the close pairs.  Points are split by their
   distance to a vantage point; by the triangle inequality only points near the dividing
   distance can have partners on the other side, and only those are compared across it.
3. Links become groups by repeated minimum steps on saved tables.  A shard reports each
   point's smallest partner group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.tables import HOT_SHARE, SMALL_BATCH, look_up, map_batches, map_text, read, saved

_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Two fingerprints within four bits also agree on three whole blocks of these seven.
_FINE_BLOCKS = ((0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9))
#: A shard of more distinct fingerprints than this is dealt again by three blocks.
CROWDED = 1 << 16
#: The block pairs find every pair of fingerprints that differ in up to this many bits.
MAX_DISTANCE = len(_BLOCKS) - 2
_LEAF = 256
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of one UTF-8 text: each bit is the majority over its word shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], seed)
                           for s, e in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK], strict=True)], dtype="<u8")
        votes += _bit_counts(hashes)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def _bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the values have each bit set; summed bytewise in runs too short to overflow."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255
    counts = np.add.reduce(bits[whole:], axis=0, dtype=np.uint8).astype(np.int64)
    if whole:
        counts += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``print`` (the 64 bits as a long) for every row; a null text counts as empty."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        prints = np.array([fingerprint(t, shingle) if t else 0 for t in texts], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return map_text(docs.select("doc_id", "text"), rows, "doc_id long, print long", size=SMALL_BATCH)


def _groups_of(near: np.ndarray) -> np.ndarray:
    """The smallest connected index of each row of a symmetric, reflexive neighbour matrix."""
    label = near.argmax(axis=1)
    while True:
        best = np.where(near, label[None, :], len(near)).min(axis=1)
        best = np.minimum(best, label)[np.minimum(best, label)]
        if (best == label).all():
            return label
        label = best


class _Links:
    """Close pairs within one set of fingerprints, as links from members to their group's first."""

    def __init__(self, distance: int) -> None:
        self.distance, self.found = distance, []

    def within(self, points: np.ndarray) -> None:
        if len(points) <= _LEAF:
            self._compare(points)
            return
        apart = np.bitwise_count(points ^ points[len(points) // 2])
        edge = int(np.median(apart))
        if edge == apart.max():
            edge -= 1
        inner = apart <= edge
        if not inner.any():
            self._across(points, points)
            return
        self.within(points[inner])
        self.within(points[~inner])
        for ring in range(max(0, edge - self.distance + 1), edge + 1):
            self._across(points[apart == ring], points[~inner & (apart <= ring + self.distance)])

    def _across(self, one: np.ndarray, other: np.ndarray) -> None:
        half = _LEAF // 2
        for a in range(0, len(one), half):
            for b in range(0, len(other), 8 * half):
                left, right = one[a:a + half], other[b:b + 8 * half]
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= self.distance
                rows, columns = near.any(axis=1), near.any(axis=0)
                if rows.any():
                    self._compare(np.concatenate([left[rows], right[columns]]))

    def _compare(self, points: np.ndarray) -> None:
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= self.distance
        first = _groups_of(near)
        linked = points != points[first]
        self.found.append((points[linked], points[first[linked]]))


def _close(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each shard of rows that are sorted by shard."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= 8, sizes)
    found = []
    for step in range(1, min(8, len(keys))):
        pair = (keys[step:] == keys[:-step]) & small[step:]
        at = np.flatnonzero(pair)
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        found.append((prints[at], prints[at + step]))
    for shard in np.flatnonzero(sizes > 8):
        links = _Links(distance)
        links.within(np.unique(prints[edges[shard]:edges[shard + 1]]))
        found += links.found
    return found


def _shard_links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: list[np.ndarray], prints: list[np.ndarray]) -> pa.RecordBatch:
            found = _close(np.concatenate(keys), np.concatenate(prints), distance)
            one, other = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["node", "least"])

        keys, prints = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("shard").to_numpy()
            value = batch.column("print").to_numpy().view(np.uint64)
            # The last shard of a batch may go on in the next one.
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (keys and keys[-1][-1] != key[-1]):
                yield links([*keys, key[:cut]], [*prints, value[:cut]])
                keys, prints = [], []
            keys.append(key[cut:])
            prints.append(value[cut:])
        if keys:
            yield links(keys, prints)

    return run


def _dealt(prints: DataFrame, blocks: tuple[tuple[int, int], ...], equal: int) -> DataFrame:
    """Each fingerprint once per choice of ``equal`` blocks, with a shard for what the blocks hold."""
    values = [F.shiftrightunsigned("print", at).bitwiseAND((1 << bits) - 1) for at, bits in blocks]
    widest = max(bits for _, bits in blocks)
    shards = []
    for number, chosen in enumerate(combinations(values, equal)):
        shard = F.lit(number).cast("long")
        for value in chosen:
            shard = F.shiftleft(shard, widest) + value
        # The number of blocks keeps the two ways to deal apart.
        shards.append(F.lit(equal << 48) + shard)
    return prints.select("print", F.explode(F.array(*shards)).alias("shard"))


def close_links(prints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (``node``, ``least``) that connect all distinct fingerprints within ``distance`` bits.

    Shards with more than ``crowded`` fingerprints are dealt again by more and smaller blocks, so
    that no task gets one whole; close pairs of such a shard meet in one of the finer ones.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    dealt = _dealt(prints, _BLOCKS, 2)
    full = saved(dealt.groupBy("shard").count().where(F.col("count") > crowded).select("shard"), "crowded")
    if not full.isEmpty():
        again = dealt.join(full, "shard", "left_semi").select("print").distinct()
        dealt = dealt.join(full, "shard", "left_anti").select("print", "shard").unionByName(_dealt(again, _FINE_BLOCKS, 3))
    dealt = dealt.repartition("shard").sortWithinPartitions("shard")
    return map_batches(dealt.select("shard", "print"), _shard_links(distance), "node long, least long").where("node != least").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links (``node`` > ``least``), the smallest node it is connected to.

    Each pass links a node's partners to its smallest one, then replaces every partner by
    that one's own smallest; the tables between passes are saved, so no plan grows.
    """
    links = saved(links, "links")
    while True:
        smallest = links.groupBy("node").agg(F.min("least").alias("best"))
        joined = links.join(smallest, "node")
        moved = joined.select(
            F.explode(F.array(F.struct("node", F.col("best").alias("least")),
                              F.struct(F.col("least").alias("node"), F.col("best").alias("least")))).alias("x")).select("x.*")
        stars = saved(moved.where("node != least").distinct(), "stars")
        parents = stars.groupBy("node").agg(F.min("least").alias("up"))
        popular = stars.groupBy("least").count()
        popular = popular.where(F.col("count") > stars.count() * HOT_SHARE).where("count > 1000")
        hot = parents.join(F.broadcast(popular.select(F.col("least").alias("node"))), "node")
        jumped = look_up(stars, parents.withColumnRenamed("node", "least"), "least",
                         hot.withColumnRenamed("node", "least"), F.col("node"))
        after = saved(jumped.select("node", F.coalesce("up", "least").alias("least"), F.col("up").isNotNull().alias("open")), "links")
        links = after.select("node", "least").distinct()
        state = after.agg(F.max("open"), F.count("*"), F.countDistinct("node")).first()
        if not state[0] and state[1] == state[2]:
            return links


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    Texts are lower-cased (A-Z), split at ASCII white space and cut into shingles of
    ``shingle`` words; fingerprints link at up to ``distance`` differing bits, and
    ``component_id`` is the smallest ``doc_id`` a document is linked to over any number of
    steps, its own included.  Null and empty texts have fingerprint zero and link like any
    other.  Repeated rows give repeated rows.  A row without an id belongs to the group of
    its text; its ``component_id`` is null if no row of the group has an id.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "prints")
    groups = components(close_links(prints.select("print"), distance))
    placed = prints.join(groups.select(F.col("node").alias("print"), "least"), "print", "left")
    placed = saved(placed.withColumn("least", F.coalesce("least", "print")), "placed")
    groups = saved(placed.groupBy("least").agg(F.min("first").alias("component_id"), F.count("*").alias("size")).where("size > 1"), "groups")
    large = groups.where(F.col("size") > prints.count() * HOT_SHARE)
    placed = look_up(placed, groups.drop("size"), "least", large.drop("size"), F.col("print"))
    answer = placed.where("n > 1 or component_id is not null").select(
        "print", F.coalesce("component_id", "first").alias("component_id"), "n")
    answer = saved(answer, "answer")
    hot = answer.where(F.col("n") > rows.count() * HOT_SHARE)
    found = look_up(rows, answer.drop("n"), "print", hot.drop("n"), F.coalesce("doc_id", F.lit(0)))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that share id and text are one document.  Where no row of a group has an id, rows
    with different texts all stay.
    """
    groups = near_duplicates(docs, shingle, distance)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    text = "__text"
    while text in docs.columns:
        text += "_"
    return kept.withColumn(text, F.xxhash64("text")).dropDuplicates(["doc_id", text]).drop(text)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=4, distance=4)
