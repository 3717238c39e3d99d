"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language gets a
raw-content dictionary of sample text. A text is compressed with every
dictionary, block by block so that all of it is judged against the samples, and
gets the language that makes it smallest.

NULL texts and texts without a letter are ``und``. Languages that are NULL take
no part in learning. Repeated rows are predicted alike.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
EXCERPT = 256  # characters that one document lends to its language's dictionary
EXCERPTS = 64  # of each language
MOST_LANGUAGES = 1_000  # bounds the broadcast dictionaries at 66 MB, four bytes a character
NO_LETTERS = re.compile(r"[\W\d_]+")
BLOCK = 4_096  # bytes compressed at once
#: Short words must count as matches, so the shortest match is four bytes.
COMPRESSION = {"strategy": zstandard.STRATEGY_LAZY, "min_match": 4, "search_log": 3, "window_log": 17, "chain_log": 16, "hash_log": 16}


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Sample text of each language, from a fixed number of excerpts of its documents.

    Excerpts are picked by their hash, which neither depends on ids nor on order.
    """
    start = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - EXCERPT, F.lit(1))).cast("int") + 1
    excerpts = (labelled.where(F.col(lang_col).isNotNull() & (F.trim(text_col) != ""))
                .select(F.col(lang_col).alias("lang"), F.substr(F.col(text_col), start, F.lit(EXCERPT)).alias("excerpt"))
                .distinct())  # copies of one text would fill a dictionary
    order = Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt")
    picked = excerpts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= EXCERPTS)
    found = (picked.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("excerpt")), "\n").alias("sample"))
             .limit(MOST_LANGUAGES + 1).collect())
    if len(found) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages are labelled; clean {lang_col!r} first")
    return {r.lang: _plain(r.sample) for r in sorted(found, key=lambda r: r.lang)}


def _plain(text: str) -> bytes:
    """Lower-case words alone: capitals, figures and signs say little about the language."""
    return NO_LETTERS.sub(" ", text.lower()).encode()


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        how = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **COMPRESSION)
        self.each = {}
        for lang, sample in dictionaries.items():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=how)
            self.each[lang] = zstandard.ZstdCompressor(compression_params=how, dict_data=known)
        self.letter = regex.compile(r"\p{L}")

    def judge(self, text: str | None) -> tuple[str, float]:
        """Language, and by what share its compressed size is under the next best."""
        if text is None or not self.each or not self.letter.search(text):
            return UNKNOWN, 0.0
        data = _plain(text)
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = sorted((sum([len(c.compress(b)) for b in blocks]), lang) for lang, c in self.each.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


@functools.lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> Compressors:
    return Compressors(dict(dictionaries))


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``lang_pred``, ``score`` (0 to 1) and whether the margin is wide enough to be ``accepted``."""
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    @F.arrow_udf("struct<lang: string, score: double>")
    def judge(texts: pa.Array) -> pa.Array:
        compressors = _compressors(shipped.value)
        lang, score = zip(*[compressors.judge(t.as_py()) for t in texts])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return docs.select(F.col(id_col), judge(text_col).alias("found")).select(
        id_col, F.col("found.lang").alias("lang_pred"), "found.score", (F.col("found.score") >= least_margin).alias("accepted"))
