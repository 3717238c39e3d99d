import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from costline.llm.phrases import BLOCKS, Block, chunks, find_phrases

SCHEMA = "lang string, text string, phrase string, n int"


def expected(rows, least, top):
    """The same phrases, counted one by one."""
    counts, words, out = defaultdict(Counter), Counter(), []
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i:i + k]]}
        found = []
        for p in often.keys() - inside:
            if len(p) > 1:
                score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2_000])
def test_phrases_equal_a_plain_count(spark, top):
    pick = random.Random(1)
    vocabulary = ["de", "en", "und", "New", "York", "new", "york", "É", "é", " ", "x\x00", "the", "of", "state"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    rows = [(pick.choice(["en", "de", None, ""]), text(pick.randint(0, 60)), "p", 1) for _ in range(150)]
    rows += [("en", None, None, None), (None, None, None, None), ("en", "", "", 0), ("fr", "New York state of " * 3_000, "p", 1)] + [rows[0]] * 40
    found = find_phrases(spark.createDataFrame(rows, SCHEMA), min_count=6, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 6, top)


def test_no_phrases_in_an_empty_table(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_phrase_belongs_to_one_chunk():
    text = " ".join(f"w{i}" for i in range(500))
    for size in range(1, 5):
        found = Counter(tuple(w[i:i + size]) for chunk, own in chunks(text, 3) for w in [chunk.decode().split()] for i in range(own) if i + size <= len(w))
        words = text.split()
        assert found == Counter(tuple(words[i:i + size]) for i in range(500 - size + 1))
    assert len(list(chunks(text, 3))) > 5


def test_a_block_takes_little_memory():
    pick = random.Random(2)
    lines = [b" ".join(b"w%d" % pick.randrange(20_000) for _ in range(20)) for _ in range(10_000)]
    block = pa.RecordBatch.from_pylist([{"block": 0, "langs": ["en"] * 10_000, "own": [17] * 10_000, "n": [1] * 10_000, "chunks": b"\n".join(lines)}], BLOCKS)
    tracemalloc.start()
    try:
        found = Block(*(c[0] for c in block.columns[1:]), 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.counts.sum() == 4 * 17 * 10_000
    assert peak < 200 * 200_000  # bytes for each word
