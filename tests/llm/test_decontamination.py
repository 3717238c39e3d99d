import random
import re

import pytest
from pyspark.sql import functions as F

from costline.llm.decontamination import _words, find_contamination, hit_words, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, spans string, doc int", "item_id long, text string, gram string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    """Every window of every item looked for at every place."""
    grams = {}
    for item, text, *_ in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            grams.setdefault(tuple(w[i:i + size]), set()).add(item)
    out = []
    for doc, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    found |= grams[tuple(w[i:i + size])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice(["Sea", "é", "İ", "x1", "tide", "日本", "wind"]) + pick.choice([" ", "-", ".\n", "_"]) for _ in range(n))
    items = [(i, text(pick.choice([3, 9, 10, 25])), "g") for i in range(20)] + [(20, None, None), (21, " .", "g"), (None, text(12), "g")]
    items += [(22, items[0][1], "g"), (0, text(15), "g")]  # one text under two ids, two texts under one id
    docs = [(i, "(" + text(8) + pick.choice(items[:20])[1].upper() + "; " + text(8), "s", 1) for i in range(40)]
    docs += [(40, None, None, None), (41, "", "s", 1), (42, text(5_000), "s", 1), (None, items[3][1], "s", 1), docs[0], docs[0], (0, "other", "s", 1)]
    return docs, items


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hits_equal_a_plain_search(spark, rows, broadcast_bytes):
    docs, items = rows
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), broadcast_bytes=broadcast_bytes)
    got = found.select("row.doc_id", "n_words", hit_words(F.col("spans")), "items").collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, items)


def test_spans_or_documents_go(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = [(1, f"<p>Before. {item}!  After, all.", "s", 1), (2, "Clean  text.\n", "s", 1), (3, item, "s", 1), (4, None, "s", 1),
            (5, f"{item[4:]}... and {item[:-7]}.", "s", 1)]
    table, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, item, "g")], ITEMS)
    found = remove_contamination(table, items)
    assert found.columns == table.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: "<p>Before. After, all.", 2: "Clean  text.\n", 3: "", 4: None, 5: "and "}
    assert {r.doc_id for r in remove_contamination(table, items, remove="documents").collect()} == {2, 4}
    assert remove_contamination(table, items.limit(0)).collect() == table.collect()
    assert remove_contamination(table.limit(0), items).count() == 0


def test_words_are_split_without_a_match_for_each(spark):
    texts = ["", None, " .a--B1_É\x00\x7fx ", "...", "日本 İx", "\U0001F600a b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("text", _words(F.col("text")).alias("words"))
    assert [r.words for r in found.collect()] == [words(t) for t in texts]
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
