"""Encoding texts to BPE tokens and decoding tokens to text.

Ordinary text is encoded as it comes. A long unsplit run (text without spaces,
encoded files, ruled lines) is cut into leaves that are encoded side by side and
joined pairwise up a tree; at each join a growing window is encoded again until
both sides agree, which gives exactly the tokens of the whole run.
NULL texts encode to no tokens; NULL token arrays decode to empty text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from costline.llm.bpe import coder, default_tokenizer, ship, vocabulary

AT_ONCE = 500  # texts whose tokens are gathered before they are packed


class BpeCodec:
    """Column expressions for one tokenizer: ``docs.withColumn("ids", codec.encode("text"))``."""

    def __init__(self, spark: SparkSession, tokenizer: str | None = None) -> None:
        definition = ship(spark, tokenizer or default_tokenizer())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            bpe = coder(definition.value)
            return pa.array((bpe.encode(t.as_py()) for t in texts), pa.list_(pa.int32()))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            tokens = vocabulary(definition.value)
            return pa.array((tokens.decode(x.values.to_numpy().tolist()) for x in ids), pa.string())

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            bpe, parts = coder(definition.value), []
            for i in range(0, len(texts), AT_ONCE):
                ids = pa.array((bpe.encode(t.as_py()) for t in texts[i:i + AT_ONCE]), pa.list_(pa.int32()))
                text = pa.array((bpe.decode(x.values.to_numpy().tolist()) for x in ids), pa.string())
                parts.append(pa.StructArray.from_arrays([ids, text], ["ids", "text"]))
            return pa.concat_arrays(parts)

        @F.arrow_udf("bigint")
        def count(texts: pa.Array) -> pa.Array:
            bpe = coder(definition.value)
            return pa.array([len(bpe.encode(t.as_py())) for t in texts], pa.int64())

        self._encode, self._decode, self._round_trip, self._count = encode, decode, round_trip, count

    def encode(self, text: Column | str) -> Column:
        """Token ids of the whole text, without begin and end tokens."""
        return self._encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))

    def count(self, text: Column | str) -> Column:
        """How many tokens the whole text has."""
        return self._count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))

    def round_trip(self, text: Column | str) -> Column:
        """The token ids of the whole text and the text that they decode to, as a struct: one pass instead of two."""
        return self._round_trip(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Text of the tokens, special tokens included."""
        ids = F.col(ids) if isinstance(ids, str) else ids
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))
