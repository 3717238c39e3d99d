import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import xxhash

from costline.llm.mixing import mix
from costline.llm.nearest_vectors import nearest
from costline.llm.ngram_model import filter_parts, score_texts
from costline.llm.simhash import near_duplicates


def components(rows):
    """Fingerprints by definition, compared each with each."""
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("costline.llm.simhash.CHUNK", 3)
    rng = np.random.default_rng(1)
    text = [f"w{x}" for x in rng.integers(0, 999, 400)]
    rows = [(1, None), (2, " \n"), (3, "One two"), (4, "one TWO")]
    for i in range(10, 40):
        text[rng.integers(0, 400)] = "changed"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame([(i, t, 0) for i, t in [*rows, rows[5]]], "doc_id long, text string, fp int")).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == components(rows)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("bits", [8, 13])
def test_scores_of_known_and_new_texts(spark, monkeypatch, bits):
    monkeypatch.setattr("costline.llm.ngram_model.LEAST_BITS", bits)
    rows = [(1, "the cat sat", True), (2, "The cat ran", True), (3, "the cat sat", False), (4, None, True), (5, "dog", None)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    tokens = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for _, t, train in rows if train for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(text)))
    assert found[3].score > found[3].base_score
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, train boolean")).count() == 0


@pytest.mark.parametrize("part_bytes", [64 << 20, 20_000])
def test_every_bigram_counts(spark, part_bytes):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 300, 400)), i % 4 > 0) for i in range(80)]
    singles, pairs = Counter(), Counter()
    tokens = lambda t: [*t.split(), "\n"]
    for _, text, train in rows:
        if train:
            singles.update(tokens(text))
            pairs.update(zip(["\n", *tokens(text)], tokens(text)))
    n, v = sum(singles.values()), len(singles)

    def chance(a, b):
        times = 2 ** (pairs[a, b].bit_length() - 1) if pairs[a, b] else 0
        return 0.2 * times / singles[a] + 0.8 * (singles[b] + 1) / (n + v + 1)

    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    sparse = {r.doc_id: r.score for r in score_texts(docs, part_bytes=part_bytes, entry_bits=200).collect()}  # hardly ever wrong
    usual = {r.doc_id: r.score for r in score_texts(docs, part_bytes=part_bytes).collect()}
    for i, text, _ in rows:
        exact = sum(math.log10(chance(a, b)) for a, b in zip(["\n", *tokens(text)], tokens(text)))
        assert math.isclose(sparse[i], exact)
        assert exact - 1e-9 <= usual[i] <= 0.99 * exact


def test_filter_parts_cover_all_shards():
    assert filter_parts({}, 256, 100) == [range(0, 256)]
    assert filter_parts({3: 400, 9: 400, 10: 8, 200: 5_000, 201: 8}, 256, 100) == [range(0, 10), range(10, 200), range(200, 201), range(201, 256)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, (600, 1))
    points[100:160] = points[20]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (None, rows[0][1]), rows[40], (904, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).toPandas()
    assert set(found["query_id"]) == set(range(0, 600, 20))
    hits = 0
    for q, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = (points * points[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        hits += len(set(order) & set(own["vec_id"]))
        assert list(own["rank"]) == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        assert [*zip(-own["score"], own["vec_id"])] == sorted(zip(-own["score"], own["vec_id"]))
    assert hits >= 0.9 * 20 * 30
    few = nearest(vectors.where("vec_id < 5"), vectors.where("vec_id = 0"), k=20)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3, 4]


def test_equal_scores_at_the_cut_are_ranked_by_id(spark):
    points = [[1.0, 0.0, 0.0]] + [[1.0, float(i), float(-i)] for i in range(60, 0, -1)] + [[2.0, 0.0, 0.0]]
    vectors = spark.createDataFrame([(i, p, "s") for i, p in enumerate(points)], "vec_id long, embedding array<double>, score string")
    found = nearest(vectors, vectors.where("vec_id = 0"), k=20, probes=8).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [61, *range(1, 20)]


def shares(rows, docs):
    """How much of a mixture each source has, in tokens of one word each."""
    texts, tokens = {d: t for d, t, _ in docs}, Counter()
    for r in rows:
        tokens[r.source] += len((texts[r.doc_id] or "").split())
    return tokens


def test_mixture_meets_its_weights(spark):
    words = lambda n: " ".join(["the"] * n)
    rows = [(i, words(10), "big") for i in range(800)] + [(i, words(10), "small") for i in range(800, 1000)]
    rows += [(2000, None, None), (2001, "", "empty"), (2002, words(1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"weight": F.lit("w"), "epoch": F.lit(None)})
    columns = ("row.doc_id", "row.source", "weight", "epoch", "place")
    found = mix(docs, max_repeats=1.5, blocks=64).select(*columns).collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}  # everything comes at least once
    assert all(0 <= r.place <= 1 for r in found) and max(r.epoch for r in found) <= 1
    tokens = shares(found, rows)
    assert tokens["big"] == 8000 and tokens[None] in (1, 2)
    assert mix(docs.limit(0)).count() == 0
    some = docs.where("doc_id < 1000")
    for budget, repeats in ((5_000, 2), (12_000, 1.6), (18_000, 2.5)):
        found = mix(some, max_repeats=repeats, budget=budget, blocks=64).select(*columns).collect()
        tokens, weights = shares(found, rows), {r.source: r.weight for r in found}
        assert abs(sum(weights.values()) - 1) < 1e-9 and weights["small"] > 0.2
        for source, weight in weights.items():  # to the nearest block
            assert abs(tokens[source] - weight * budget) <= 10 * 30
    for limits in ({"max_entropy": 0.1}, {"budget": 20_000, "max_repeats": 1.5}):
        with pytest.raises(ValueError):
            mix(some, **limits)
