"""Byte-level BPE encoding of distinct words, and decoding.

The new words of a batch are merged side by side: each step makes the next merge of every word
at once.  A word takes as many steps as it has merges, so this is for words of ordinary length.

Long words are cut from left to right instead.  BPE cuts every word in one way, and the cut of a
prefix followed by a token is the cut of the longer prefix exactly if the two tokens at the seam
would not have merged otherwise.  So one number per prefix, its last token, describes its whole
encoding.  These words are visited in sorted order, which is a depth-first walk of their trie: for
each word only the prefixes it does not share with the word before are worked out.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import list_entries
from afterhours.llm.tables import map_batches, map_text, read, saved

#: How byte-level vocabularies cut a text into words.
_WORD = regex.compile(r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
#: Encodings that a worker keeps for later batches.
_KNOWN_WORDS = 150_000
#: Words of more bytes are cut from left to right.
_LONG = 32
_STRIDE = 64
_NEVER = np.iinfo(np.int64).max


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """A byte-level BPE vocabulary (the JSON form of the ``tokenizers`` library)."""

    def __init__(self, source: str) -> None:
        data = json.loads(source)
        as_byte = _printable_bytes()
        spell = lambda token: bytes(as_byte[c] for c in token)
        self.ids = {spell(t): i for t, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.spelled = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.ranks = {(spell(a), spell(b)): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # The last merge that makes each token: its left part, its right part and the rank.
        self.made = {a + b: (a, b, rank) for (a, b), rank in sorted(self.ranks.items(), key=lambda x: -x[1])}
        # The same merges by number, sorted by pair: rank and resulting token.  One number more stands for a word's end.
        self.end = max(self.ids.values()) + 1
        self.bytes = np.array([self.ids.get(bytes([b]), -1) for b in range(256)])
        pairs = sorted((self.ids[a] * (self.end + 1) + self.ids[b], rank) for (a, b), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array([*pairs, (_NEVER, 0)]).T.copy()
        self.results = np.array([self.ids[b"".join(map(spell, pair))] for pair in merges], dtype=np.int64)
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """BPE by its definition: join the pair of lowest rank until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end of a token, from its last byte on up, each with the rank that absorbs it."""
        if (token, side) not in self.spines:
            parts, part, rank = [], token, len(self.ranks)
            while part in self.made:
                parts.append((part, rank))
                rank = self.made[part][2]
                part = self.made[part][side]
            self.spines[token, side] = [(part, rank), *reversed(parts)]
        return self.spines[token, side]

    def _fit(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        It does unless, at some point of building both, the parts that meet at the seam would
        merge before either is absorbed into its own token.
        """
        if not before:
            return self.merged(token) == [token]
        left, right, i, j, never = self._spine(before, 1), self._spine(token, 0), 0, 0, len(self.ranks)
        while True:
            (a, up), (b, over) = left[i], right[j]
            rank = self.ranks.get((a, b), never)
            # Of equal merges the leftmost goes first.
            if rank < up and rank <= over and rank < never:
                return False
            if up == over == never:
                return True
            i, j = i + (up <= over), j + (over <= up)

    def _last(self, word: bytes, last: list[bytes | None], end: int) -> bytes:
        """The last token of ``word[:end]``, from the last tokens of shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            number = self.ids.get(token)
            if number is None:
                continue
            before = last[start]
            if before is None:
                before = self._last(word, last, start)
            pair = self.ids.get(before, -1) << 20 | number
            fits = self.fits.get(pair)
            if fits is None:
                if len(self.fits) >= _KNOWN_WORDS:
                    self.fits.clear()
                fits = self.fits[pair] = self._fit(before, token)
            if fits:
                last[end] = token
                return token
        raise ValueError(f"the vocabulary cannot spell {word[:end]!r}")

    def _next_merges(self, tokens: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Rank and place, as one number, of the merge of the tokens at two places."""
        pairs = tokens[at] * (self.end + 1) + tokens[after]
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found] * len(tokens) + at, _NEVER)

    def _learn_short(self, words: list[tuple[bytes, str]]) -> None:
        """Add the encodings of ``words``, merging all of them side by side."""
        sizes = np.array([len(raw) + 1 for raw, _ in words])
        ends = np.cumsum(sizes) - 1
        firsts = ends - sizes + 1
        tokens = self.bytes[np.frombuffer(b"\0".join(raw for raw, _ in words) + b"\0", dtype=np.uint8)]
        tokens[ends] = self.end
        if (tokens < 0).any():
            raise ValueError("the vocabulary lacks single bytes of the text")
        places = np.arange(len(tokens))
        before, after = places - 1, places + 1
        after[-1] = before[0] = len(tokens) - 1
        merges = self._next_merges(tokens, places, after)
        while True:
            best = np.minimum.reduceat(merges, firsts)
            rank, at = np.divmod(best[best < _NEVER], len(tokens))
            if not len(at):
                break
            gone = after[at]
            tokens[at] = self.results[rank]
            tokens[gone], merges[gone] = -1, _NEVER
            after[at] = after[gone]
            before[after[at]] = at
            merges[at] = self._next_merges(tokens, at, after[at])
            # What stands before a word's first token is the end of another word, which never merges.
            merges[before[at]] = self._next_merges(tokens, before[at], at)
        left = (tokens >= 0) & (tokens != self.end)
        made = tokens[left].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(left)[ends]).tolist()
        for (_, word), start, stop in zip(words, [0, *stops], stops):
            self.known[word] = made[start:stop]

    def learn(self, words: set[str]) -> None:
        """Add the encodings of ``words``."""
        spelled = [(w.encode(), w) for w in words]
        if short := [x for x in spelled if len(x[0]) <= _LONG]:
            self._learn_short(short)
        self._learn_long([x for x in spelled if len(x[0]) > _LONG])

    def _learn_long(self, words: list[tuple[bytes, str]]) -> None:
        """Add the encodings of ``words``; what is known of a prefix serves all words that share it."""
        last, previous = [b""], b""
        for raw, word in sorted(words):
            size, shared = len(raw), 0
            for shared, (a, b) in enumerate(zip(previous, raw)):
                if a != b:
                    break
            else:
                shared = min(len(previous), size)
            last[shared + 1:] = [None] * (size - shared)
            for end in range(_STRIDE, size, _STRIDE):  # long words step by step, so that recursion stays shallow
                if last[end] is None:
                    self._last(raw, last, end)
            tokens, end = [], size
            while end:
                token = last[end] or self._last(raw, last, end)
                tokens.append(self.ids[token])
                end -= len(token)
            tokens.reverse()
            self.known[word] = array("i", tokens).tobytes()
            previous = raw

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers end to end; null is empty."""
        pieces = []
        for text in texts:
            parts = self.at_special.split(text) if text and self.at_special else [text or ""]
            pieces.append([part if i % 2 else _WORD.findall(part) for i, part in enumerate(parts)])
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        self.learn({w for parts in pieces for words in parts[::2] for w in words} - self.known.keys())
        known = self.known.__getitem__
        return [b"".join(b"".join(map(known, part)) if i % 2 == 0 else np.int32(self.special[part]).tobytes()
                         for i, part in enumerate(parts)) for parts in pieces]


_LOADED: dict[str, Encoder] = {}


def _encoder(source: str) -> Encoder:
    """One encoder per Python worker."""
    if source not in _LOADED:
        _LOADED.clear()
        _LOADED[source] = Encoder(source)
    return _LOADED[source]


def _vocabulary(docs: DataFrame, path: str):
    """The vocabulary file, read once and sent to the executors (a few megabytes at most)."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``text`` by ``tokens``, its token ids (array of int).

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library.  Special
    tokens spelled out in a text become their ids.  A null or empty text has no tokens.  Other
    columns stay, but one named ``tokens`` is replaced.
    """
    source = _vocabulary(docs, vocabulary)
    columns = [c for c in docs.columns if c not in ("text", "tokens")]
    schema = docs.select(*columns, F.array(F.lit(0)).alias("tokens")).schema

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = _encoder(source.value).encode(batch.column("text").to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in made])]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(made), dtype=np.int32)))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), tokens], [*columns, "tokens"])

    return map_text(docs.select(*columns, "text"), rows, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, what ``tokens`` spell; bytes that are not UTF-8 become replacement characters.

    Null or empty ``tokens`` give an empty text.
    """
    source = _vocabulary(encoded, vocabulary)
    encoded = encoded.drop("text")

    def run(batches):
        spelled = _encoder(source.value).spelled
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        lengths = np.array([len(t) for t in table])
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        letters = np.frombuffer(b"".join(table), dtype=np.uint8)
        for batch in batches:
            owner, tokens = list_entries(batch.column("tokens"))
            sizes = lengths[tokens]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[tokens] - ends + sizes, sizes)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, sizes, batch.num_rows))]).astype(np.int64)
            text = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(letters[at])])
            try:
                text = text.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
            yield batch.append_column("text", text)

    return map_batches(encoded, run, encoded.withColumn("text", F.lit("")).schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count and digests of its token ids and of the text they decode to."""
    path = default_vocabulary()
    # Saved, so that no task has to feed two Python workers in turn; such tasks have come to a halt.
    tokens = saved(encode(read(spark, data_dir, "documents").select("doc_id", "text"), path), "tokens")
    back = decode(tokens, path)
    return back.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
