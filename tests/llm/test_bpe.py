import random
import sys
from array import array

import regex
from tokenizers import Tokenizer

from afterhours.llm.bpe import Encoder, decode, default_vocabulary, encode


def odd_texts():
    rng = random.Random(8)
    points = [c for c in range(1, sys.maxunicode + 1, 7) if not 0xD800 <= c < 0xE000]
    spaces = [chr(c) for c in range(1, 0x3001) if chr(c).isspace() or c < 33 or c in (0x180E, 0x200B, 0x2028, 0xFEFF)]
    texts = [None, "", " ", "a", "don't we'll  go\n\n home", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "é" * 500, "x" * 3000]
    texts += ["".join(rng.choice(["the", "ing", "ST", " ", "  ", "\n", "1", "23", "!!", "ñ", "über", "'s", "<|", "日本"]) for _ in range(200)) for _ in range(60)]
    texts += ["a" + s + "b" + s + s + "c" for s in spaces]
    texts += ["".join(chr(rng.choice(points[:9000])) for _ in range(60)) for _ in range(40)]
    texts += ["".join(map(chr, rng.choices(range(1, 0x250), k=80))) for _ in range(40)]
    # Characters of recent Unicode versions are classed differently by library versions.
    return [t if t is None else regex.sub(r"[\p{Cn}]", "", t) for t in texts]


def test_ids_and_text_match_the_tokenizers_library(spark):
    path = default_vocabulary()
    known = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    for row in decode(encode(docs, path), path).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == ids, repr(texts[row.doc_id])
        assert row.text == known.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_broken_utf8_and_empty_tables(spark):
    path = default_vocabulary()
    known = Tokenizer.from_file(path)
    ids = known.encode("日本é").ids
    broken = spark.createDataFrame([(ids[:1],), (ids[1:],), (None,), ([],)], "tokens array<int>")
    expected = [known.decode(ids[:1], skip_special_tokens=False), known.decode(ids[1:], skip_special_tokens=False), "", ""]
    assert [r.text for r in decode(broken, path).collect()] == expected
    assert encode(spark.createDataFrame([], "text string"), path).count() == 0


def test_new_words_of_ordinary_length_are_merged_side_by_side(monkeypatch):
    path = default_vocabulary()
    known = Tokenizer.from_file(path)
    rng = random.Random(5)
    # Made-up words of up to 31 bytes and a space.
    words = ["".join(rng.choices("aaeeiostnrhlé", k=rng.randint(1, 15))) for _ in range(5000)] + ["a" * 31, "=" * 31, "the"]
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())

    def one_by_one(*_):
        raise AssertionError("a word was cut prefix by prefix")

    monkeypatch.setattr(encoder, "_last", one_by_one)
    text = " ".join(words)
    assert array("i", encoder.encode([text])[0]).tolist() == known.encode(text, add_special_tokens=False).ids


def test_words_around_the_length_where_the_method_changes():
    path = default_vocabulary()
    known = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    rng = random.Random(6)
    texts = ["".join(rng.choices("aeiostnrhl", k=n)) for n in range(28, 38) for _ in range(50)] + ["\0", "a\0b", "\0" * 40]
    for text, made in zip(texts, encoder.encode(texts), strict=True):
        assert array("i", made).tolist() == known.encode(text, add_special_tokens=False).ids, text


def test_a_vocabulary_without_merges():
    bare = """{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1}, "merges": []}}"""
    assert array("i", Encoder(bare).encode(["abba"])[0]).tolist() == [0, 1, 1, 0]
