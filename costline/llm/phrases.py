"""Phrases: words that stand together more often than their parts suggest.

Texts are cut at punctuation and line ends into pieces, and pieces into words
(A-Z in lower case). Phrases are counted by prefix-free parsing. Certain words,
chosen by their hash, end a chunk, so the same passage is cut in the same way
wherever it stands. Chunks overlap by one word less than the longest phrase has,
and a phrase belongs to the chunk in which it starts before the overlap. Only the
distinct chunks are kept, with how often each occurs, and phrases are counted
inside them, weighted by that.

The distinct chunks are packed into blocks. A block sends the hashes of its
phrases to shards, which add up the counts of all blocks and ask one block for
the text of each frequent phrase. So no task holds all phrases, and text crosses
the network for frequent ones only. Phrases whose 64-bit hashes are equal would be
counted as one.

NULL texts count as empty and NULL languages as ``und``. Repeated rows count as
often as they occur.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.sources.snapshots import snapshot_path, write_snapshot

PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]+")
ONE_IN = 32  # words that end a chunk
HELD = 200_000  # distinct chunks that a task adds up before it passes them on
BLOCK_BYTES = 8 << 20  # chunks packed into one block
SHARDS_A_BLOCK = 2  # or more, so that a shard is smaller than a block's phrases
LEAST_BITS = 7  # of a hash that name its shard: 128 shards or more
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, for multiplicative hashing
SCALE = 1_000_000  # scores are in millionths

CHUNKS = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("own", pa.int32()), ("n", pa.int64())])
BLOCKS = pa.schema([("block", pa.int64()), ("langs", pa.list_(pa.string())), ("own", pa.list_(pa.int32())), ("n", pa.list_(pa.int64())), ("chunks", pa.binary())])
COUNTS = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])


def chunks(text: str, overlap: int) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, and in how many of its first words phrases start that belong to it."""
    for piece in PIECE_ENDS.split(text.encode().lower()):  # of bytes, both know ASCII only
        words, start = piece.split(), 0
        for end, word in enumerate(words, 1):
            if end == len(words) or zlib.crc32(word) % ONE_IN == 0:
                yield b" ".join(words[start:end + overlap]), end - start
                start = end


def _parse(overlap: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct chunks of many texts with their counts."""
        def found() -> pa.RecordBatch:
            columns = zip(*((lang, chunk, own, n) for (lang, (chunk, own)), n in seen.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CHUNKS)], schema=CHUNKS)

        seen: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*(batch.column(i) for i in range(2))):
                lang = lang.as_py()
                seen.update((lang, chunk) for chunk in chunks(text.as_py(), overlap))
                if len(seen) >= HELD:
                    yield found()
                    seen.clear()
        if seen:
            yield found()

    return parse


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of chunks, one to a line."""
    task, blocks, rows, held = TaskContext.get().partitionId(), 0, [], 0

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        return pa.RecordBatch.from_pylist([{
            "block": task << 32 | blocks, "langs": table["lang"].to_pylist(), "own": table["own"].to_pylist(), "n": table["n"].to_pylist(),
            "chunks": b"\n".join(table["chunk"].to_pylist())}], schema=BLOCKS)

    for batch in batches:
        rows.append(batch)
        held += batch.column("chunk").nbytes
        if held >= BLOCK_BYTES:
            yield packed()
            rows, held, blocks = [], 0, blocks + 1
    if held:
        yield packed()


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each of the values begins."""
    return np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))


class Block:
    """The phrases that belong to one block's chunks: their hashes in order, how often each occurs, and a place of each."""

    def __init__(self, langs: pa.ListScalar, own: pa.ListScalar, n: pa.ListScalar, lines: pa.BinaryScalar, longest: int) -> None:
        self.lines = lines.as_py()
        chunks = self.lines.split(b"\n")
        sizes = np.fromiter((chunk.count(b" ") + 1 for chunk in chunks), np.int32, len(chunks))
        self.langs, self.ends = langs.values.dictionary_encode(), np.cumsum(sizes, dtype=np.int32)
        seeds = np.array([xxhash.xxh3_64_intdigest(x, 1) for x in self.langs.dictionary.to_pylist()], np.uint64)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(map(bytes.split, chunks))), np.uint64, self.ends[-1])
        del chunks
        at = np.flatnonzero(np.arange(len(hashes), dtype=np.int32) < np.repeat(self.ends - sizes + own.values.to_numpy(), sizes)).astype(np.int32)
        chunk = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[at]
        key, n, found = seeds[self.langs.indices.to_numpy()][chunk], n.values.to_numpy(), []
        for size in range(1, longest + 1):  # added up one by one, or all places of all sizes would be held together
            inside = at + size <= self.ends[chunk]
            at, chunk = at[inside], chunk[inside]
            key = (key[inside] ^ hashes[at + size - 1]) * MIX
            key ^= key >> np.uint64(29)
            order = np.argsort(key)
            first = _firsts(key[order])
            found.append((key[order[first]], np.add.reduceat(n[chunk[order]], first), at[order[first]], np.full(len(first), size, np.int8)))
        del hashes, key, at, chunk, inside, order, first
        keys, counts, places, lengths = map(np.concatenate, zip(*found))
        del found
        order = np.argsort(keys)
        self.keys, self.counts, self.places, self.lengths = keys[order], counts[order], places[order], lengths[order]

    def phrases(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """The phrases with these hashes."""
        words, at = self.lines.split(), np.searchsorted(self.keys, keys)
        places, lengths = self.places[at], self.lengths[at]
        texts = [b" ".join(words[p:p + n]).decode() for p, n in zip(places.tolist(), lengths.tolist())]
        langs = self.langs.take(pa.array(np.searchsorted(self.ends, places, "right"))).dictionary_decode()
        return pa.RecordBatch.from_arrays([langs, pa.array(texts, pa.string()), pa.array(lengths.astype(np.int32)), pa.array(counts)], schema=PHRASES)


def _count(longest: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes and counts of each block's phrases, by shard."""
        for batch in batches:
            for block, *rest in zip(*batch.columns):
                found = Block(*rest, longest)
                shards, starts = np.unique(found.keys >> np.uint64(64 - bits), return_index=True)
                for shard, start, end in zip(shards.tolist(), starts, [*starts[1:], len(found.keys)]):
                    yield pa.RecordBatch.from_pylist([{"shard": shard, "block": block.as_py(), "keys": found.keys[start:end].tobytes(),
                                                       "counts": found.counts[start:end].tobytes()}], schema=COUNTS)

    return count


def _frequent(min_count: int):
    def frequent(shard: pa.Table) -> pa.Table:
        """The frequent phrases of one shard, each under one block that has it."""
        keys, counts = ([np.frombuffer(x.as_py(), kind) for x in shard[c]] for c, kind in (("keys", np.uint64), ("counts", np.int64)))
        block = np.repeat(np.arange(shard.num_rows, dtype=np.int32), [len(k) for k in keys])
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        first = _firsts(keys[order])
        sums = np.add.reduceat(counts[order], first)
        often = sums >= min_count
        chosen, sums = order[first[often]], sums[often]
        at = [np.flatnonzero(block[chosen] == b) for b in range(shard.num_rows)]
        return pa.table({"block": shard["block"], "keys": pa.array([keys[chosen[a]].tobytes() for a in at], pa.binary()),
                         "counts": pa.array([sums[a].tobytes() for a in at], pa.binary())}).filter(pa.array([len(a) > 0 for a in at], pa.bool_()))

    return frequent


def _name(longest: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *block, asked in zip(*batch.columns):
                asked = asked.as_py()
                yield Block(*block, longest).phrases(*(np.frombuffer(b"".join(a[c] for a in asked), kind)
                                                       for c, kind in (("keys", np.uint64), ("counts", np.int64))))

    return name


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How often words and phrases occur, and how many words each language has.

    The first table has ``lang``, ``phrase``, its number of words ``size`` and its count ``f`` for
    all phrases of up to ``longest`` words that occur ``min_count`` times or more; the second has ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    kept = lambda df, name: write_snapshot(df, snapshot_path(spark, f"phrase-{name}"))
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parsed = texts.mapInArrow(_parse(longest - 1), "lang string, chunk binary, own int, n bigint").groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))
    blocks = kept(parsed.mapInArrow(_pack, "block bigint, langs array<string>, own array<int>, n array<bigint>, chunks binary"), "blocks")
    bits = max(LEAST_BITS, (blocks.count() * SHARDS_A_BLOCK - 1).bit_length())
    counted = blocks.mapInArrow(_count(longest, bits), "shard int, block bigint, keys binary, counts binary")
    asked = (counted.groupBy("shard").applyInArrow(_frequent(min_count), "block bigint, keys binary, counts binary")
             .groupBy("block").agg(F.collect_list(F.struct("keys", "counts")).alias("asked")))
    named = (blocks.join(kept(asked, "asked"), "block").drop("block")
             .mapInArrow(_name(longest), "lang string, phrase string, size int, f bigint"))
    words = blocks.select(F.explode(F.arrays_zip("langs", "own", "n")).alias("c")).groupBy(F.col("c.langs").alias("lang"))
    return kept(named, "counts"), words.agg(F.sum(F.col("c.own") * F.col("c.n")).alias("n"))


def find_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, inside: int = 80, top: int = 2_000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases by the Dice coefficient of their parts, in millionths.

    A phrase of three words or more has several pairs of parts; that with the lowest
    score counts. Phrases that stand inside a longer one ``inside`` per cent of the
    time or more are left out. Returns ``lang``, ``rank``, ``phrase``, its count ``a``,
    those of its parts ``l`` and ``r``, the language's words ``n``, and ``score``.
    Equal scores are ranked by count, then by text.
    """
    counts, words = count_phrases(docs, longest, min_count, lang_col, text_col)
    w = F.split("phrase", " ", -1)
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), w.alias("w"))
    span = (phrases.where("size > 2").select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
            .select("lang", "a", "w", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i")))
    longer = span.groupBy("lang", part(F.col("i"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer"))
    cut = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR CAST(longer AS DECIMAL(20)) * 100 < CAST(a AS DECIMAL(20)) * {inside}")
    cut = (cut.select("lang", "phrase", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
           .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    score = F.expr(f"CAST(a AS DECIMAL(20)) * {2 * SCALE} DIV (CAST(l AS DECIMAL(20)) + r)")
    scored = (cut.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
