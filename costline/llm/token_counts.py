"""Token counts of whole texts and of all their prefixes.

A dynamic programme over prefixes gives each prefix's count in one step from a
shorter one, so budget and truncation questions need no second encoding.
NULL texts count as empty. Special strings inside a text count as one token, as
in the tokenizer library. Repeated rows are answered each on their own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.bpe import coder, default_tokenizer, ship


def token_counts(docs: DataFrame, budget: int, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fit_chars``.

    ``fit_chars`` is the number of characters of the longest prefix that, as a
    text of its own, has at most ``budget`` tokens: where to cut the text.
    """
    definition = ship(docs.sparkSession, tokenizer or default_tokenizer())

    @F.arrow_udf("struct<n_tokens: bigint, fit_chars: bigint>")
    def measure(texts: pa.Array) -> pa.Array:
        bpe = coder(definition.value)
        n, fit = zip(*[bpe.measure(t.as_py(), budget) for t in texts])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(fit, pa.int64())], ["n_tokens", "fit_chars"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), measure(text).alias("found"))
    return rows.select(id_col, "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > budget).alias("over_limit"), "found.fit_chars")


def prefix_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``counts``, whose k-th entry is the token count of the text's first k characters."""
    definition = ship(docs.sparkSession, tokenizer or default_tokenizer())

    @F.arrow_udf("array<int>")
    def walk(texts: pa.Array) -> pa.Array:
        bpe = coder(definition.value)
        return pa.array([[n for part in bpe.walk(t.as_py()) for n in part] for t in texts], pa.list_(pa.int32()))

    return docs.select(F.col(id_col), walk(F.coalesce(F.col(text_col), F.lit(""))).alias("counts"))


def tokens_in_prefix(counts: Column, chars: int | Column) -> Column:
    """Token count of the first ``chars`` characters, read from ``prefix_counts``."""
    k = F.least(F.lit(chars), F.size(counts))
    return F.when(k < 1, 0).otherwise(F.element_at(counts, F.greatest(k, F.lit(1))))
