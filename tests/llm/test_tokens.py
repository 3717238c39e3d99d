import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costline.llm.bpe import BytePairCoder, default_tokenizer
from costline.llm.bpe_codec import BpeCodec
from costline.llm.token_counts import prefix_counts, token_counts, tokens_in_prefix

PARTS = ["a", " ", "  ", "\n", "'", "re", "'re", "é", "1", "!", "<|endoftext|>", "<|", "the ", " wor", "あ", "😀", "\x1c", "\x85", " "]


@pytest.fixture(scope="module")
def both():
    path = default_tokenizer()
    with open(path, encoding="utf-8") as f:
        return BytePairCoder(f.read()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), st.integers(0, 6))
def test_tokens_and_prefixes_are_the_librarys(both, text, budget):
    coder, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    assert coder.encode(text).tolist() == ids
    assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    prefixes = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
    assert [n for part in coder.walk(text) for n in part] == prefixes
    fits = [k + 1 for k, n in enumerate(prefixes) if n <= budget]
    assert coder.measure(text, budget) == (len(ids), max(fits, default=0))


@settings(max_examples=30, deadline=None)
@given(st.sampled_from(["a", "ab", "é", "あい", "etaoin", "=-"]), st.integers(1, 900), st.integers(3, 70))
def test_halves_of_long_runs_join_exactly(both, unit, times, leaf):
    coder, library = both
    assert coder.encode_long(unit * times, leaf) == library.encode(unit * times, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\t ", "\u3000 "])
def test_long_white_space_at_the_limit(both, space):
    coder, library = both
    text = "word " * 1_020 + space * (100_000 // len(space)) + "end"
    start = time.process_time()
    tokens, fit = coder.measure(text, 1_024)
    assert time.process_time() - start < 3
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert tokens == count(text) and count(text[:fit]) <= 1_024 < count(text[:fit + 1])


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "word " * 3000, 7), (3, "word " * 3000, 7), (None, "x", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(token_counts(docs, budget=10).collect(), key=str)
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit, r.fit_chars) for r in found} == {
        1: (0, 0, False, 0), 2: (0, 0, False, 0), 3: (15000, 3001, True, 49), None: (1, 1, False, 1)}
    assert len(found) == 5
    codec = BpeCodec(spark)
    back = docs.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()
    assert all(r.back == (r.text or "") for r in back) and len(back[2].ids) == 3001
    both = docs.select("text", codec.encode("text").alias("ids"), codec.round_trip("text").alias("coded")).collect()
    assert all(r.coded.ids == r.ids and r.coded.text == (r.text or "") for r in both)
    assert docs.limit(0).withColumn("ids", codec.encode("text")).count() == 0


def test_prefix_counts_answer_without_encoding(spark):
    docs = spark.createDataFrame([(1, "hello world")], "doc_id long, text string")
    counts = prefix_counts(docs)
    assert counts.select(tokens_in_prefix(counts.counts, 0), tokens_in_prefix(counts.counts, 5), tokens_in_prefix(counts.counts, 99)).first() == (0, 1, 2)


def test_default_tokenizer_is_in_the_named_folder():
    assert os.path.dirname(default_tokenizer()) == os.environ["TOKENIZER_DIR"]
