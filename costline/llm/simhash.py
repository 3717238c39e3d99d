"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit position that is set in over half
of the hashes of a text's word shingles. Fingerprints that differ in few bits
link, and linked fingerprints form components.

Pairs are found by the pigeonhole principle. With the bits cut into ``blocks``
blocks, two fingerprints that differ in at most k bits agree on some choice of
``blocks - k`` whole blocks, so only fingerprints that share such a choice are
compared. Equal fingerprints are one node however many documents have them. A
choice that many fingerprints share is dealt out as pairs of chunks, each of
which reports a spanning forest of its links instead of the links themselves.

Documents whose text is NULL or has no word get fingerprint zero and link like
any other. Repeated rows are returned as often as they occur; documents without
an id take part and can't name a component unless no other member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.operators.graph import component_labels

BITS = 64
AT_ONCE = 1 << 16  # shingles whose bits are unpacked together
CHUNK = 2_000  # fingerprints of one shared choice of blocks that a task compares with as many others


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    n = len(words) - shingle_words + 1
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, max(n, 1))
    set_in = sum(np.unpackbits(hashes[i:i + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), AT_ONCE))
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text's shingles (lower-cased A-Z, XXH64 with seed 42) as a long."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(F.coalesce(text, F.lit("")))


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks over every choice of ``blocks - max_bits`` of the blocks, as signed longs."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _forest(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the index of a row that stands for all it is linked with inside its group.

    Rows of a group stand together. Each row is compared with the one d places
    on, for every d that stays inside some group.
    """
    root = np.arange(len(prints))
    at = np.arange(len(prints))
    for d in range(1, len(prints)):
        at = at[at < len(prints) - d]
        at = at[groups[at] == groups[at + d]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + d]) <= max_bits]
        while len(near := near[root[near] != root[near + d]]):
            a, b = root[near], root[near + d]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (up := root[root])).any():
                root = up
    return root


def _links(max_bits: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            groups, prints = rows["g"].to_numpy(), rows["fp"].to_numpy()
            last = np.searchsorted(groups, groups[-1])  # the last group may go on in the next batch
            kept = rows.iloc[last:]
            yield stars(groups[:last], prints[:last])
        if kept is not None:
            yield stars(kept["g"].to_numpy(), kept["fp"].to_numpy())

    def stars(groups: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        root = _forest(groups, prints.view(np.uint64), max_bits)
        far = prints != prints[root]
        return pd.DataFrame({"a": prints[far], "b": prints[root][far]})

    return find


def linked(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct fingerprints in column ``fp`` as their links do."""
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                        for i, m in enumerate(block_masks(blocks, max_bits))])
    keyed = prints.select("fp", F.explode(choices).alias("c")).select("fp", "c.i", "c.key")
    shared = keyed.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    dealt = (keyed.join(shared, ["i", "key"])
             .select("i", "key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
             .select(F.xxhash64("i", "key", F.least("own", "other"), F.greatest("own", "other")).alias("g"), "fp"))
    return (dealt.repartition("g").sortWithinPartitions("g")
            .mapInPandas(_links(max_bits), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, blocks: int = 5,
                    id_col: str = "doc_id", text_col: str = "text", carry: Sequence[Column] = ()) -> DataFrame:
    """Per row: id, ``fingerprint`` (16 hex digits), ``component_id``, the smallest id it is linked with, and the columns to ``carry``.

    ``component``, a fingerprint, also tells apart components in which no row has an id.
    """
    marked = docs.select(F.struct(*carry, F.lit(None).alias("_")).alias("carried"), F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("id").alias("first"))
    labels = component_labels(prints.select(F.col("fp").alias("node")), linked(prints.select("fp"), max_bits, blocks))
    members = labels.withColumnRenamed("node", "fp").join(prints, "fp")
    firsts = members.groupBy("label").agg(F.min("first").alias("component_id"))
    found = members.join(firsts, "label").select("fp", "component_id", "label")
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return marked.join(found, "fp").select(
        F.col("id").alias(id_col), digits("fp").alias("fingerprint"), "component_id", digits("label").alias("component"), "carried.*").drop("_")


def keep_first_of_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each component: that with the smallest id, one without an id only if none has one."""
    key = F.xxhash64(id_col, text_col).alias("key")
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, carry=[key], **options)
    alike = found.groupBy("component", F.col(id_col).alias("id"), "key").agg(F.count("*").alias("n"))
    first = alike.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "key", "n")).alias("first")).select("first.key", "first.n")
    kept = docs.withColumn("_key", key).join(first.toDF("_key", "_n"), "_key")
    # Rows repeated as a whole are few; only they are shuffled once more.
    return kept.where("_n = 1").unionByName(kept.where("_n > 1").dropDuplicates(["_key"])).select(*docs.columns)
