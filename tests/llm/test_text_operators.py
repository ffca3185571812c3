"""Text operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from linewise.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, read_ranks
from linewise.llm.exact_dedup import drop_copies, find_copies, grow_directory
from linewise.llm.near_dedup import PARITY_WORDS, drop_near_copies, find_near_copies, parity
from linewise.llm.packing import pack_documents
from linewise.llm.quality_rules import TEXT_RULES, keep_good, measure_documents, order_rules
from linewise.llm.word_tokens import TRAILING_MARKS, WordTokens

WORD = r"[^\x20\x09-\x0D]+"
#: Made-up documents: null, empty, blank, odd scripts, repeats, a long text and near copies of it.
LONG = " ".join(f"word{i * i % 997}" for i in range(300))
TEXTS = [
    None, "", " \t\n", "one", "One", "it's 12 o'clock  now\n\n…", "中文 текст é ü 🙂 x", "a b c a b c\na b c\na b c",
    LONG, LONG.replace(" ", "\n", 5), LONG.replace("word4 ", "other "), LONG.replace("word9 ", ""), "x" * 5000,
    "<|endoftext|> İstanbul ΣΑΣ", LONG.upper(), "a | b | c | d ###", "don't, don't. DON'T!",
]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "kept as it is") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


@pytest.fixture
def empty(docs):
    return docs.where("false")


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_byte_bpe_equals_the_merges_and_decodes(docs, empty):
    data = _file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(data), special_tokens={})
    for row in encode_texts(docs, data).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    bpe = ByteBpe(read_ranks(data))
    random = np.random.default_rng(1)
    for _ in range(2000):
        text = "".join(random.choice(["a", "th", "ing", "é", "中", " ", "0", "!!", "Ж", "er"], 12))
        assert bpe.encode(text).tolist() == known.encode_ordinary(text)
    assert encode_texts(empty, data).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    data = _file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(data)
    pieces = pack_documents(docs, data, window=64, open_windows=2).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in own.itertuples())
    assert set(pieces.doc_id) == set(range(len(TEXTS)))
    used = pieces.groupby("sequence_id").length.sum()
    assert used.max() <= 64 and all(n & (n - 1) == 0 for n in used)
    assert pack_documents(empty, data).count() == 0


def test_exact_copies(docs, empty):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(text.encode()).hexdigest())
                for text, g in groups.items() for i in g}
    assert {tuple(r) for r in find_copies(docs, bucket_keys=1).collect()} == expected
    left = drop_copies(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(g) for g in groups.values())
    assert find_copies(empty).count() == 0


def test_directory_splits_only_overfull_buckets():
    slots = grow_directory({0: 3, 1: 3, 8: 1}, bucket_keys=3, most_bits=4)
    assert len(slots) == 16 and slots[0] == (0, 4) and slots[1] == (1, 4) and set(slots[8:]) == {(1, 1)}
    assert grow_directory({5: 99}, bucket_keys=1, most_bits=3)[5] == (5, 3)  # equal keys cannot be split further


def test_near_copies(docs, empty):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())

    sets = [shingles(text) for text in TEXTS]
    home = list(range(len(TEXTS)))
    for _ in home:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    home[i] = home[j] = min(home[i], home[j])
    found = {tuple(r) for r in find_near_copies(docs, words=2).collect()}
    assert found == {(i, len(sets[i]), home[i], home[i] == i) for i in range(len(TEXTS))}
    assert {r.doc_id for r in drop_near_copies(docs, words=2).collect()} == {i for i, h in enumerate(home) if i == h}
    assert find_near_copies(empty).count() == 0


def test_near_copies_on_both_sides_of_the_threshold(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(200)]
    texts = []  # made-up copies of one text, each with its own edits: 0.7 to 0.9 similar to it, less to one another
    for n in range(90):
        words = base.copy()
        for at in random.choice(200, 5 + n % 15, replace=False):
            words[at] = f"edit{random.integers(40)}"
        texts.append(words)
    sets = [set(zip(x, x[1:], strict=False)) for x in texts]
    home = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)]
    for _ in home:
        for i, j in links:
            home[i] = home[j] = min(home[i], home[j])
    assert 1 < len(set(home)) < len(home)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in find_near_copies(docs, words=2).collect()} == dict(enumerate(home))


def test_parity_bitmaps_differ_in_no_more_bits_than_the_sets_in_shingles():
    random = np.random.default_rng(4)
    for size in (1, 50, 3000):
        a = np.unique(random.integers(0, 1 << 64, size, np.uint64))
        b = np.union1d(a[size // 4:], random.integers(0, 1 << 64, size // 5, np.uint64))
        bits = sum(((x ^ y) & ((1 << 64) - 1)).bit_count() for x, y in zip(parity(a), parity(b), strict=True))
        assert len(parity(a)) == PARITY_WORDS and bits <= len(np.setxor1d(a, b))
        assert size == 3000 or bits >= 0.8 * len(np.setxor1d(a, b))


def test_quality_measures(docs, empty):
    for row in measure_documents(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert {r.doc_id for r in keep_good(docs, TEXT_RULES).collect()}.isdisjoint({TEXTS.index(LONG.upper()), 15})
    assert measure_documents(empty).count() == 0


def test_rules_are_ordered_by_the_whole_table(spark):
    docs = spark.createDataFrame([(i, "first" if i < 100 else "rest") for i in range(4000)], "doc_id long, text string")
    rules = {word: lambda text, word=word: text.contains(word) for word in ("first", "rest")}
    assert order_rules(docs, rules, sample_rows=80) == ["rest", "first"]


def test_word_tokens_equal_the_tokenizer():
    data = _file("word_bpe_49k.json").decode()
    tokenizer, tokens = Tokenizer.from_str(data), WordTokens(data)
    random = np.random.default_rng(4)
    parts = ["İ", "I", "i", "an", "é", "ß", "中", " ", "\n", "7", *TRAILING_MARKS]
    texts = ["".join(random.choice(parts, 9)) for _ in range(3000)] + [f"x İ{m} aİ{m}{m}" for m in TRAILING_MARKS]
    for text in texts:
        assert tokens.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
