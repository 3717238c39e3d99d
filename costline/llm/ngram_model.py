"""A bigram language model in a log-frequency Bloom filter.

Text is words between ASCII white space, A-Z in lower case, then one end token.
The corpus is packed into blocks of token numbers once. Each block asks for the
counts of its own vocabulary, so every token's count is exact however large the
whole vocabulary grows. Counting is cut into shards by hash, the more of them the
more blocks there are, so a shard stays as large as it is.

The counts of all bigrams are quantised to powers of two and held by a Bloom
filter: a bigram that occurs 2**q times or more is entered once for each level
from 0 to q. Its frequency is read by asking for one level after the other until
one is missing. A filter may find a level too many, but never one too few.

Every shard has its own segment of the filter. Segments are broadcast in parts of
a fixed size, as many as the corpus needs, and each part answers for all blocks
before the next one goes out. So nothing is left out and no task or driver holds
the whole filter. Each part is one more pass over the blocks: give large
executors larger parts.

A token's probability mixes its share after the token before it with its
add-one share of all tokens.

NULL texts count as empty, which is one end token. Rows with a NULL ``train``
flag aren't learnt from. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.sources.snapshots import snapshot_path, write_snapshot

BLOCK_BYTES = 8 << 20  # text packed into one block
BLOCKS_A_SHARD = 8  # text that each shard of the counts stands for
LEAST_BITS = 8  # of a hash that name its shard: 256 shards or more
AT_ONCE = 1 << 17  # tokens scored or looked up together
PROBES = 8  # bits of the filter that an entry sets
TIMES = np.concatenate([[0], 2.0 ** np.arange(64)])  # that each level of frequency stands for
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word has a newline
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, for multiplicative hashing


def _tokens(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _before(tokens: np.ndarray, end: int) -> np.ndarray:
    """The token before each; the end token comes before a document's first."""
    return np.concatenate([np.array([end], tokens.dtype), tokens[:-1]])


def _bigrams(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return _scrambled(before * MIX + tokens)


def shard_bits(blocks: int) -> int:
    """How many leading bits of a hash name its shard."""
    return max(LEAST_BITS, (blocks // BLOCKS_A_SHARD).bit_length())


def _shards(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after the shard's: two of a shard's bigrams hardly ever share them, and they halve the shuffle."""
    return (keys >> np.uint64(32 - bits)).astype(np.uint32)


def _by_shard(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted hashes fall into, and where."""
    shards, starts = np.unique(_shards(keys, bits), return_index=True)
    return zip(shards.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


PACKED = "block bigint, ids array<bigint>, train array<boolean>, sizes array<bigint>, tokens binary, vocabulary binary, counts binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their vocabulary as sorted hashes with training counts, and their tokens as places in it."""
    task, blocks = TaskContext.get().partitionId(), 0

    def packed(rows: list[tuple[int | None, bool, np.ndarray]]) -> pa.RecordBatch:
        ids, train, tokens = zip(*rows)
        sizes = [len(t) for t in tokens]
        vocabulary, places = np.unique(np.concatenate(tokens), return_inverse=True)
        counts = np.bincount(places[np.repeat(train, sizes)], minlength=len(vocabulary)).astype(np.uint32)
        return pa.RecordBatch.from_pylist([{
            "block": task << 32 | blocks, "ids": ids, "train": train, "sizes": sizes, "tokens": places.astype(np.uint32).tobytes(),
            "vocabulary": vocabulary.tobytes(), "counts": counts.tobytes()}], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()), ("vocabulary", pa.binary()), ("counts", pa.binary())])
    rows, held = [], 0
    for batch in batches:
        for doc, train, text in zip(*(batch.column(i) for i in range(3))):
            text = text.as_py()
            rows.append((doc.as_py(), train.as_py(), _tokens(text)))
            held += len(text or "")
            if held >= BLOCK_BYTES:
                yield packed(rows)
                rows, held, blocks = [], 0, blocks + 1
    if rows:
        yield packed(rows)


def _ask(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vocabulary by shard."""
        for batch in batches:
            for block, vocabulary, counts in zip(*(batch.column(i) for i in range(3))):
                vocabulary, counts = np.frombuffer(vocabulary.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)
                yield pa.RecordBatch.from_pylist([
                    {"block": block.as_py(), "shard": s, "keys": vocabulary[at].tobytes(), "counts": counts[at].tobytes()}
                    for s, at in _by_shard(vocabulary, bits)], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    return ask


COUNTED = "block bigint, shard int, counts binary, total bigint, distinct bigint"


def _count(table: pa.Table) -> pa.Table:
    """Training counts of one shard's vocabulary, answered to each block in the order it asked.

    The first answer also has the shard's total and number of distinct tokens.
    """
    keys, counts = _numbers(table["keys"], np.uint64), _numbers(table["counts"], np.uint32)
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, np.concatenate(counts), len(distinct)).astype(np.int64)
    answers = np.split(sums[places], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(table.num_rows) == 0
    return pa.table({"block": table["block"], "shard": table["shard"], "counts": pa.array([a.tobytes() for a in answers], pa.binary()),
                     "total": first * sums.sum(), "distinct": first * np.count_nonzero(sums)})


def _pairs(bits: int):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bigrams in each block's training documents by shard, with their counts."""
        for batch in batches:
            for train, sizes, tokens, vocabulary in zip(*(batch.column(i) for i in range(4))):
                learnt = np.repeat(np.array(train.as_py(), bool), sizes.as_py())
                keys, counts = np.unique(_block_bigrams(tokens, vocabulary)[learnt], return_counts=True)
                short, counts = _short(keys, bits), counts.astype(np.uint32)
                yield pa.RecordBatch.from_pylist([{"shard": s, "keys": short[at].tobytes(), "counts": counts[at].tobytes()}
                                                  for s, at in _by_shard(keys, bits)], schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    return pairs


def _block_bigrams(tokens: pa.BinaryScalar, vocabulary: pa.BinaryScalar) -> np.ndarray:
    """Hash of every token of a block with the one before it."""
    hashes = np.frombuffer(vocabulary.as_py(), np.uint64)[np.frombuffer(tokens.as_py(), np.uint32)]
    return _bigrams(_before(hashes, END), hashes)


def _places(keys: np.ndarray, level: int, sizes: np.uint64 | np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for keys at one level of frequency, in segments of ``sizes`` bits."""
    x = _scrambled(keys.astype(np.uint64) + np.array([level], np.uint64) * MIX)
    for _ in range(PROBES):
        x = _scrambled(x + MIX)
        yield x % sizes


def _segment(entry_bits: int):
    def fill(table: pa.Table) -> pa.Table:
        """One shard's segment of the filter."""
        keys, places = np.unique(np.concatenate(_numbers(table["keys"], np.uint32)), return_inverse=True)
        counts = np.bincount(places, np.concatenate(_numbers(table["counts"], np.uint32)), len(keys))
        levels = np.frexp(counts)[1]  # q + 1 for 2**q times or more
        size = max(8, entry_bits * int(levels.sum()))
        bits = np.zeros(size, bool)
        for level in range(levels.max(initial=0)):
            for at in _places(keys[levels > level], level, np.uint64(size)):
                bits[at] = True
        return pa.table({"shard": table["shard"][:1], "size": pa.array([size], pa.int64()),
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    return fill


def filter_parts(sizes: dict[int, int], shards: int, part_bytes: int) -> list[range]:
    """All shards in runs whose segments, of ``sizes`` bits, fit into one part; a larger segment is a part by itself."""
    starts, held = [0], 0
    for shard, size in sorted(sizes.items()):
        if held and held + size > 8 * part_bytes:
            starts.append(shard)
            held = 0
        held += size
    return [range(a, b) for a, b in zip(starts, [*starts[1:], shards])]


class FilterPart:
    """Segments of the filter for a run of shards, given as (shard, size in bits, bytes)."""

    def __init__(self, shards: range, bits: int, segments: list[tuple[int, int, bytes]]) -> None:
        self.shards, self.bits = shards, bits
        self.sizes, self.starts = np.full(len(shards), 8, np.uint64), np.zeros(len(shards), np.uint64)
        at = 1  # shards without bigrams share one empty byte
        for shard, size, part in segments:
            self.sizes[shard - shards.start], self.starts[shard - shards.start] = size, at
            at += len(part)
        self.filled = b"\0" + b"".join(part for _, _, part in segments)

    def own(self, keys: np.ndarray) -> np.ndarray:
        """The keys that this part answers for, each once and in order."""
        shards = _shards(keys, self.bits)
        return np.unique(keys[(shards >= self.shards.start) & (shards < self.shards.stop)])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Frequency of each key: 0 for none, q + 1 for 2**q times or more."""
        filled, found = np.frombuffer(self.filled, np.uint8), np.zeros(len(keys), np.uint8)
        segment, short = _shards(keys, self.bits) - self.shards.start, _short(keys, self.bits)
        asking, level = np.arange(len(keys)), 0
        while len(asking):
            there = np.ones(len(asking), bool)
            for at in _places(short[asking], level, self.sizes[segment[asking]]):
                byte = filled[self.starts[segment[asking]] + (at >> np.uint64(3))]
                there &= (byte >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            asking, level = asking[there], level + 1
            found[asking] = level
        return found


def _probe(shipped: Broadcast):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Frequencies of the bigrams of each block that one part of the filter answers for, in the order of their hashes."""
        part = shipped.value
        for batch in batches:
            for block, tokens, vocabulary in zip(*(batch.column(i) for i in range(3))):
                keys = part.own(_block_bigrams(tokens, vocabulary))
                levels = b"".join(part.levels(keys[i:i + AT_ONCE]).tobytes() for i in range(0, len(keys), AT_ONCE))
                yield pa.RecordBatch.from_pylist([{"block": block.as_py(), "levels": levels}], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("levels", pa.binary())])
    return probe


def _frequencies(packed: DataFrame, segments: DataFrame, bits: int, part_bytes: int) -> DataFrame:
    """Frequencies of every block's bigrams, one row for each ``part`` of the filter."""
    spark = packed.sparkSession
    root = snapshot_path(spark, "ngram-levels")
    sizes = {r.shard: r["size"] for r in segments.select("shard", "size").collect()}  # two numbers a shard
    for n, shards in enumerate(filter_parts(sizes, 1 << bits, part_bytes)):
        own = segments.where(F.col("shard").between(shards.start, shards.stop - 1)).collect()  # part_bytes at most
        shipped = spark.sparkContext.broadcast(FilterPart(shards, bits, own))
        write_snapshot(packed.select("block", "tokens", "vocabulary").mapInArrow(_probe(shipped), "block bigint, levels binary"), f"{root}/part={n}")
        shipped.destroy()
    return spark.read.schema("block bigint, levels binary, part int").parquet(root)


class Scorer:
    """Scores blocks of documents."""

    def __init__(self, total: int, distinct: int, weight: float) -> None:
        self.total, self.distinct, self.weight = total, distinct, weight

    def score(self, sizes: np.ndarray, tokens: np.ndarray, vocabulary: np.ndarray, counts: np.ndarray,
              levels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known tokens, add-one score and model score of each document, in powers of ten."""
        before = _before(tokens, np.searchsorted(vocabulary, END))
        bigrams = _bigrams(vocabulary[before], vocabulary[tokens])
        distinct = np.unique(bigrams)  # in the order of ``levels``
        known, base, score = np.empty(len(tokens), np.int64), np.empty(len(tokens)), np.empty(len(tokens))
        for at in (slice(i, i + AT_ONCE) for i in range(0, len(tokens), AT_ONCE)):
            seen = counts[tokens[at]]
            alone = (seen + 1) / (self.total + self.distinct + 1)
            pairs = TIMES[levels[np.searchsorted(distinct, bigrams[at])]]
            # These are powers of two up to the count, but for a few that the filter finds too high.
            after = np.minimum(np.minimum(pairs, seen) / np.maximum(counts[before[at]], 1), 1)
            known[at], base[at] = seen > 0, np.log10(alone)
            score[at] = np.log10(self.weight * after + (1 - self.weight) * alone)
        return tuple(np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in (known, base, score))


def score_texts(docs: DataFrame, train_col: str = "train", weight: float = 0.2, part_bytes: int = 64 << 20, entry_bits: int = 12,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learns from the rows whose ``train_col`` is true and scores all rows.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both the
    log10 probability of the whole text. ``weight`` is the bigrams' part in the
    mixture, ``part_bytes`` the most of the filter that is broadcast at once. With
    12 ``entry_bits`` about one absent bigram in 300 is taken for a rare one.
    """
    spark = docs.sparkSession
    kept = lambda df, name: write_snapshot(df, snapshot_path(spark, f"ngram-{name}"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(train_col, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    packed = kept(rows.mapInArrow(_pack, PACKED), "blocks")
    bits = shard_bits(packed.count())
    asked = packed.select("block", "vocabulary", "counts").mapInArrow(_ask(bits), "block bigint, shard int, keys binary, counts binary")
    counted = kept(asked.groupBy("shard").applyInArrow(_count, COUNTED), "counts")
    total, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    segments = (packed.select("train", "sizes", "tokens", "vocabulary").mapInArrow(_pairs(bits), "shard int, keys binary, counts binary")
                .groupBy("shard").applyInArrow(_segment(entry_bits), "shard int, size bigint, bits binary"))
    levels = _frequencies(packed, kept(segments, "filter"), bits, part_bytes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(total, distinct, weight)
        for batch in batches:
            for ids, sizes, tokens, vocabulary, answers, levels in zip(*(batch.column(i) for i in range(6))):
                sizes = np.array(sizes.as_py(), np.int64)
                counts = np.concatenate([np.frombuffer(a["counts"], np.int64) for a in answers.as_py()])
                levels = np.frombuffer(b"".join(a["levels"] for a in levels.as_py()), np.uint8)
                found = scorer.score(sizes, np.frombuffer(tokens.as_py(), np.uint32), np.frombuffer(vocabulary.as_py(), np.uint64), counts, levels)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(sizes), *map(pa.array, found)],
                                                 ["id", "n_tokens", "n_known", "base_score", "score"])

    by_block = lambda df, order, c: df.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(order, c))).alias(f"all_{c}"))
    scored = (packed.join(by_block(counted, "shard", "counts"), "block").join(by_block(levels, "part", "levels"), "block")
              .select("ids", "sizes", "tokens", "vocabulary", "all_counts", "all_levels")
              .mapInArrow(score, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
