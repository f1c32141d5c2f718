"""Phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted length by length.  The corpus is cut into shards of about a million words,
each a stream of word ids.  For every length, a shard packs the ids of the two overlapping
shorter phrases at each place into one key and counts its keys in counting quotient filters,
one per key range.  Filters of a range are merged over all shards; frequent phrases get ids,
which go back to the shards that have them, and the next length starts from these.  A phrase
can only be frequent if both shorter ones are, so the streams thin out without any loss, and no
table of phrases is ever sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterhours.llm.bytetext import Texts, as_texts, byte_set, mix, slices, unmix
from afterhours.llm.quotients import merge, pack, unpack
from afterhours.llm.tables import map_batches, read, saved

#: ``.``, ``,``, ``;``, ``:``, ``!``, ``?`` and line ends: no phrase reaches across them.
_STOPS = byte_set((0x2E, 0x2E), (0x2C, 0x2C), (0x3A, 0x3B), (0x21, 0x21), (0x3F, 0x3F), (0x0A, 0x0D))
_GAPS = _STOPS | byte_set((0x20, 0x20), (0x09, 0x09))
SHARD_WORDS = 1 << 19
#: A shard is a row of several megabytes.
_SHARDS_PER_FILE = 4
#: Ids of phrases of one length take 32 bits, half a key.
_MOST_PHRASES = (1 << 32) - 2
_MOST_RANGE_BITS = 17

_SHARD = "tokens binary, keys binary, counts binary, words binary, lengths binary, word_langs binary, langs array<string>, lang_words array<long>"
_STREAM = "slice long, stream binary, words array<struct<id:long,lang:string,word:string>>"
_MERGED = "slice long, range int, kept binary, ids binary, keys binary, counts binary"


def _bytes(stream: np.ndarray) -> bytes:
    """A stream of 32-bit codes with first bytes first, then second ones: small codes compress well so."""
    return stream.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


class _Shard:
    """Words of many texts gathered into one stream of codes and a list of distinct words."""

    def __init__(self) -> None:
        self.size = 0
        self.codes: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []
        self.words: list[pa.Array] = []
        self.word_langs: list[np.ndarray] = []
        self.langs: dict[str, int] = {}
        self.lang_words: list[int] = []

    def add(self, texts: Texts, langs: list[str | None]) -> None:
        capital = (texts.data >= 65) & (texts.data <= 90)
        texts = Texts(texts.data + capital.astype(np.uint8) * np.uint8(32), texts.offsets)
        words = texts.words(_GAPS)
        if not len(words.starts):
            return
        number = np.array([self.langs.setdefault("und" if lang is None else lang, len(self.langs)) for lang in langs])
        names = as_texts(pa.array(list(self.langs)))
        # Mixed once more, or the word "de" of language "es" would be the same as the word "es" of language "de".
        lang_keys = mix(names.run_hashes(names.offsets[:-1], names.offsets[1:]))
        of_word = number[words.text]
        self.lang_words += [0] * (len(self.langs) - len(self.lang_words))
        for i, n in enumerate(np.bincount(of_word, minlength=len(self.langs)).tolist()):
            self.lang_words[i] += n
        keys, first, code = np.unique(mix(words.hashes ^ lang_keys[of_word]), return_index=True, return_inverse=True)
        stops = np.concatenate([[0], np.cumsum(_STOPS[texts.data])])
        apart = np.ones(len(code), dtype=bool)
        apart[1:] = (stops[words.starts[1:]] != stops[words.ends[:-1]]) | (words.text[1:] != words.text[:-1])
        stream = np.zeros(len(code) + int(apart.sum()), dtype=np.int64)
        stream[np.arange(len(code)) + np.cumsum(apart)] = code + 1 + sum(len(k) for k in self.keys)
        self.codes.append(stream)
        self.keys.append(keys)
        self.words.append(texts.cut_out(words.starts[first], words.ends[first]))
        self.word_langs.append(of_word[first])
        self.size += len(code)

    def batch(self) -> pa.RecordBatch:
        keys, first, code = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        tokens = np.concatenate([[0], code + 1])[np.concatenate(self.codes)]
        words = as_texts(pa.chunked_array(self.words).take(pa.array(first)))
        counts = np.bincount(tokens, minlength=len(keys) + 1)[1:]
        tokens = np.concatenate([[0], np.argsort(_by_count(counts)) + 1])[tokens]
        blobs = [keys, counts, words.data, np.diff(words.offsets).astype(np.int32), np.concatenate(self.word_langs)[first].astype(np.int32)]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([b], pa.binary()) for b in (_bytes(tokens), *(b.tobytes() for b in blobs))), pa.array([list(self.langs)]), pa.array([self.lang_words])],
            ["tokens", "keys", "counts", "words", "lengths", "word_langs", "langs", "lang_words"])


def _by_count(counts: np.ndarray) -> np.ndarray:
    """Distinct words by falling count: a shard's stream numbers them so."""
    return np.argsort(-counts, kind="stable")


def _shards(docs: DataFrame, size: int) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in slices(batches):
            shard.add(as_texts(batch.column("text")), batch.column("lang").to_pylist())
            if shard.size >= size:
                yield shard.batch()
                shard = _Shard()
        if shard.size:
            yield shard.batch()

    return saved(map_batches(docs, gather, _SHARD).withColumn("slice", F.monotonically_increasing_id()), "shards", _SHARDS_PER_FILE)


def _pairs(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase and the one a word later are both frequent, and their joint key."""
    at = np.flatnonzero((stream[:-1] > 0) & (stream[1:] > 0))
    return at, mix((stream[at].astype(np.uint64) << np.uint64(32)) | stream[at + 1].astype(np.uint64))


def _filters(slice_id: int, keys: np.ndarray, counts: np.ndarray, range_bits: int) -> Iterator[tuple[int, int, bytes]]:
    edges = np.searchsorted(keys >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1).astype(np.uint64)) if range_bits else [0, len(keys)]
    for key_range in range(1 << range_bits):
        start, end = edges[key_range], edges[key_range + 1]
        if end > start:
            yield slice_id, key_range, pack(keys[start:end], counts[start:end], range_bits)


def _counted(shards: DataFrame, range_bits: int, least: int, name: str) -> DataFrame:
    """Count the keys of all shards.  Per range and shard: which keys are frequent, and their ids in the range;
    per range, with a null ``slice``: the frequent keys and counts."""
    single = "keys" in shards.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if single:
                    keys, counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
                else:
                    keys, counts = np.unique(_pairs(_codes(row["stream"]))[1], return_counts=True)
                made = list(_filters(row["slice"], keys, counts, range_bits))
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int32(), pa.binary()))], ["slice", "range", "filter"])

    def total(table: pa.Table) -> pa.Table:
        key_range = table.column("range")[0].as_py()
        filters = [unpack(data.as_py(), range_bits, key_range) for data in table.column("filter")]
        keys, sums, place = merge(filters)
        frequent = sums >= least
        ids = np.where(frequent, np.cumsum(frequent), 0)[place]
        rows, at, seen = [], 0, np.zeros(len(keys), dtype=bool)
        for slice_id, (own, _) in zip(table.column("slice").to_pylist(), filters):
            mine = ids[at:at + len(own)]
            first = ~seen[place[at:at + len(own)]]
            seen[place[at:at + len(own)]] = True
            # The first shard with a frequent word is the one that tells how it is written.
            told = (mine[mine > 0] * 2 + first[mine > 0]).astype(np.int64)
            rows.append((slice_id, key_range, np.packbits(mine > 0).tobytes(), told.astype(np.uint32).tobytes(), None, None))
            at += len(own)
        rows.append((None, key_range, None, None, keys[frequent].tobytes(), sums[frequent].tobytes()))
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in _MERGED.split(", ")])

    counted = map_batches(shards.select(*(["slice", "keys", "counts"] if single else ["slice", "stream"])), count, "slice long, range int, filter binary")
    return saved(counted.groupBy("range").applyInArrow(total, _MERGED), name)


def _offsets(counted: DataFrame, range_bits: int) -> np.ndarray:
    """The id before the first of each range; there are at most ``2 ** 17`` ranges."""
    sizes = np.zeros((1 << range_bits) + 1, dtype=np.int64)
    for row in counted.where("slice is null").select("range", (F.length("counts") / 8).cast("long").alias("n")).collect():
        sizes[row.range + 1] = row.n
    offsets = np.cumsum(sizes)
    if offsets[-1] > _MOST_PHRASES:
        raise ValueError("more than 2**32 frequent phrases of one length; ask for more occurrences")
    return offsets


def _told(replies: pa.Table, keys: np.ndarray, offsets: np.ndarray, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The id of each of a shard's sorted keys (0: not frequent), and whether this shard writes it out."""
    ids, first = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    ranges = keys >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(keys), dtype=np.uint64)
    for key_range, kept, told in zip(*(replies.column(c).to_pylist() for c in ("range", "kept", "ids"))):
        start, end = np.searchsorted(ranges, np.array([key_range, key_range + 1], dtype=np.uint64))
        flags = np.unpackbits(np.frombuffer(kept, np.uint8), count=end - start).astype(bool)
        told = np.frombuffer(told, np.uint32).astype(np.int64)
        ids[start:end][flags] = (told >> 1) + offsets[key_range]
        first[start:end][flags] = told & 1
    return ids, first


def _thinned(stream: np.ndarray) -> bytes:
    """The stream with every run of zeros as one zero."""
    keep = np.ones(len(stream), dtype=bool)
    keep[1:] = (stream[1:] > 0) | (stream[:-1] > 0)
    return _bytes(stream[keep])


def _renamed(shards: DataFrame, counted: DataFrame, offsets: np.ndarray, range_bits: int, name: str) -> DataFrame:
    """Streams of the ids of the phrases just counted."""

    def words(shard: pa.Table, replies: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        ids, first = _told(replies, np.frombuffer(row["keys"], np.uint64), offsets, range_bits)
        stream = np.concatenate([[0], ids[_by_count(np.frombuffer(row["counts"], np.int64))]])[_codes(row["tokens"])]
        ends = np.cumsum(np.frombuffer(row["lengths"], np.int32))
        of, langs, written = np.frombuffer(row["word_langs"], np.int32), row["langs"], row["words"]
        told = [{"id": int(ids[i]), "lang": langs[of[i]], "word": written[ends[i - 1] if i else 0:ends[i]].decode()} for i in np.flatnonzero(first)]
        return _one(row["slice"], stream, told)

    def phrases(shard: pa.Table, replies: pa.Table) -> pa.Table:
        stream = _codes(shard.column("stream")[0].as_py())
        at, pairs = _pairs(stream)
        keys, place = np.unique(pairs, return_inverse=True)
        longer = np.zeros(len(stream), dtype=np.int64)
        longer[at] = _told(replies, keys, offsets, range_bits)[0][place]
        return _one(shard.column("slice")[0].as_py(), longer, [])

    def _one(slice_id: int, stream: np.ndarray, told: list[dict]) -> pa.Table:
        listed = pa.array([told], pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string()), ("word", pa.string())])))
        return pa.table([pa.array([slice_id]), pa.array([_thinned(stream)], pa.binary()), listed], ["slice", "stream", "words"])

    single = "keys" in shards.columns
    own = shards.drop("lang_words") if single else shards.select("slice", "stream")
    replies = counted.where("slice is not null").select("slice", "range", "kept", "ids")
    return saved(own.groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(words if single else phrases, _STREAM), name, _SHARDS_PER_FILE)


def _frequent(counted: DataFrame, offsets: np.ndarray) -> DataFrame:
    """Frequent phrases as (id, left, right, n): ``left`` and ``right`` are the phrases without the last and first word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_range, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("range", "keys", "counts"))):
                pairs = unmix(np.frombuffer(keys, np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1, len(pairs) + 1) + offsets[key_range]), pa.array((pairs >> np.uint64(32)).astype(np.int64)),
                     pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(np.frombuffer(counts, np.int64))],
                    ["id", "left", "right", "n"])

    return map_batches(counted.where("slice is null").select("range", "keys", "counts"), rows, "id long, left long, right long, n long")


def _cut(place: int, left: str, right: str) -> str:
    total = f"(cast({left} as decimal(20, 0)) + {right})"
    return f"named_struct('score', cast(2000000 * cast(n as decimal(20, 0)) div {total} as long), 'k', {place}, 'l', {left}, 'r', {right})"


def _joined(phrases: DataFrame, shorter: DataFrame, cuts: list[str]) -> DataFrame:
    """Phrases with the counts and words of their two overlapping shorter phrases, and their lowest-scoring cut."""
    sides = [shorter.select(*[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "phrase", "lang", "first", "last", "head", "tail", "end")])
             for side in ("l", "r")]
    both = phrases.join(sides[0], F.col("left") == F.col("l_id")).join(sides[1], F.col("right") == F.col("r_id"))
    return both.select(
        "id", "left", "right", "n", F.col("l_lang").alias("lang"), F.concat_ws(" ", "l_phrase", "r_end").alias("phrase"),
        F.col("l_first").alias("first"), F.col("r_last").alias("last"), F.col("l_n").alias("head"), F.col("r_n").alias("tail"),
        F.col("r_end").alias("end"), F.expr(f"array_min(array({', '.join(cuts)}))").alias("cut"))


def _outside(phrases: DataFrame, longer: DataFrame, share: int) -> DataFrame:
    """Phrases that no longer one covers in ``share`` percent of their occurrences."""
    covers = longer.select(F.explode(F.array("left", "right")).alias("__in"), "n").groupBy("__in").agg(F.max("n").alias("__covered"))
    joined = phrases.join(covers, F.col("id") == F.col("__in"), "left")
    return joined.where(f"__covered is null or cast(__covered as decimal(20, 0)) * 100 < cast(n as decimal(20, 0)) * {int(share)}").select(*phrases.columns)


def mine_collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000,
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` needs ``text`` and ``lang``.  Letters A-Z are lower-cased; words are separated by
    spaces and tabs, and no phrase reaches across ``. , ; : ! ?`` or a line end.  A phrase that
    occurs ``a >= least`` times is cut in two where ``2000000 * a / (l + r)``, rounded down, is
    lowest, ``l`` and ``r`` being the counts of the parts; that is its score.  A phrase is dropped
    if a longer one holds ``share`` percent of its occurrences.  Returns lang, rank, phrase, a, l,
    r, n (all words of the language) and score, by score, count and phrase.

    A null text has no words; a null language is ``und``; repeated rows count each time; an empty
    table gives an empty result.  ``shard_words`` is how many words are
    counted at a time.  Words are told apart by 64-bit hashes, phrases exactly.
    """
    shards = _shards(docs.select("text", "lang"), shard_words)
    totals = shards.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("t")).groupBy(F.col("t.langs").alias("lang")).agg(
        F.sum("t.lang_words").alias("total"))
    words = shards.agg(F.sum(F.length("tokens") / 4)).first()[0] or 0
    range_bits = min(_MOST_RANGE_BITS, (int(words) // (4 * shard_words)).bit_length())

    streams, tables = shards, []
    for length in (1, 2, 3, 4):
        counted = _counted(streams, range_bits, least, f"phrases-{length}")
        offsets = _offsets(counted, range_bits)
        tables.append(_frequent(counted, offsets))
        if length < 4:
            streams = _renamed(streams, counted, offsets, range_bits, f"streams-{length}")
            if length == 1:
                written = streams.select(F.explode("words").alias("w")).select("w.*")

    single = tables[0].select("id", "n").join(written, "id")
    single = single.select("id", "n", F.col("word").alias("phrase"), "lang", F.col("n").alias("first"), F.col("n").alias("last"),
                           F.lit(0).cast("long").alias("head"), F.lit(0).cast("long").alias("tail"), F.col("word").alias("end"))
    two = saved(_joined(tables[1], single, [_cut(1, "l_n", "r_n")]), "pairs")
    three = saved(_joined(tables[2], two, [_cut(1, "l_first", "r_n"), _cut(2, "l_n", "r_last")]), "triples")
    four = saved(_joined(tables[3], three, [_cut(1, "l_first", "r_n"), _cut(2, "l_head", "r_tail"), _cut(3, "l_n", "r_last")]), "quadruples")
    found = _outside(two, three, share).unionByName(_outside(three, four, share)).unionByName(four)

    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    found = found.select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")
    # Rank within parts of a language first, so that no task sorts all phrases of a large one.
    found = found.withColumn("__part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "__part").orderBy(*order))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return mine_collocations(read(spark, data_dir, "documents").select("text", "lang"))
