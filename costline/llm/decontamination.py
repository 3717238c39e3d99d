"""Removing benchmark passages from training text.

Texts are compared by their words: runs of digits, ASCII letters in lower case
and anything beyond ASCII. Every run of ``window`` words of a benchmark item is
one of its windows; an item of fewer words is a single window. The set of
windows is broadcast while it is small, and the training texts' own windows are
looked up in it as whole strings, so a hit is never a mere hash collision. A
larger set is joined by shuffling instead.

Windows that overlap or touch form one span. A text loses its spans, or the
whole document goes.

NULL and empty texts have no words and stay as they are. Repeated rows are each
judged. Items without an id mark words too, but aren't counted or named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.text import lower_ascii
from costline.sources.snapshots import snapshot_path, write_snapshot

APART = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII characters between words
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64  # of a window besides its text and items


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[{APART}]+"), "")  # a third of the time that matching words takes


def _window(words: str, start: str, size: str) -> Column:
    return F.array_join(F.slice(words, F.col(start), F.col(size)), " ")


def _starts(words: Column, size: Column) -> Column:
    """Where windows of so many words start, from 1; NULL if there are too few words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``gram``, its number of words ``size`` and the ``items`` that have it."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    each = sized.select("item", "words", "size", F.explode(_starts(F.col("words"), F.col("size"))).alias("start"))
    return each.groupBy(_window("words", "start", "size").alias("gram"), "size").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _spans(hits: Column) -> Column:
    """Overlapping and touching (start, end) pairs as one each; ends are exclusive."""
    def add(spans: Column, hit: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        return (F.when(F.size(spans) == 0, F.array(hit))
                .when(hit["start"] <= last["end"], F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined)))
                .otherwise(F.concat(spans, F.array(hit))))

    return F.aggregate(F.sort_array(hits), F.array().cast("array<struct<start:int,end:int>>"), add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per row of ``docs``: the row, ``n_words``, the ``spans`` of words that hits cover, and the ``items`` hit.

    Spans count words from 1 and end before ``end``.
    """
    spark = docs.sparkSession
    known = write_snapshot(benchmark_windows(benchmark, window, item_id_col, item_text_col), snapshot_path(spark, "benchmark-windows"))
    held = F.octet_length("gram") + F.aggregate("items", F.lit(0), lambda n, x: n + F.octet_length(x) + 16) + ROW_BYTES
    size, sizes = known.agg(F.coalesce(F.sum(held), F.lit(0)), F.collect_set("size")).first()
    if size <= broadcast_bytes:
        known = F.broadcast(known)
    text = F.col(text_col)
    doc = F.xxhash64(F.col(id_col), text)  # rows alike in both have the same hits
    words = docs.select(doc.alias("doc"), _words(text).alias("words"))
    if sizes != [window]:  # at most ``window`` different ones
        words = words.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    else:
        words = words.withColumn("size", F.lit(window))
    windows = (words.select("doc", "words", "size", F.explode(_starts(F.col("words"), F.col("size"))).alias("start"))
               .select("doc", "start", "size", _window("words", "start", "size").alias("gram")))
    found = (windows.join(known, ["gram", "size"])
             .groupBy("doc").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("hits"),
                                 F.collect_set("items").alias("items"))
             .select("doc", _spans(F.col("hits")).alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    found = write_snapshot(found, snapshot_path(spark, "contaminated"))  # its size decides how it is joined
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"), F.size(_words(text)).cast("long").alias("n_words"))
    return (rows.join(found, "doc", "left")
            .select("row", "n_words", *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("spans", "items")]))


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _outside(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what follows each of them up to the next word."""
    units = F.regexp_extract_all(text, F.lit(f"[^{APART}]+[{APART}]*"), F.lit(0))
    starts = F.concat(F.array(F.lit(1)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(units) + 1))
    between = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(units, a, b - a), ""))
    return F.concat(F.regexp_extract(text, f"^[{APART}]*", 0), F.array_join(between, ""))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, remove: str = "spans", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the benchmark's passages (``remove="spans"``) or without the documents that have any (``"documents"``)."""
    if remove not in ("spans", "documents"):
        raise ValueError(f"remove is spans or documents, not {remove}")
    found = find_contamination(docs, benchmark, text_col=text_col, **options)
    if remove == "documents":
        return found.where(F.size("spans") == 0).select("row.*")
    text = F.col("row")[text_col]
    clean = F.when(F.size("spans") == 0, text).otherwise(_outside(text, F.col("spans")))
    return found.select(*[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
