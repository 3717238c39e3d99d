"""Byte-level BPE from a ``tokenizers`` JSON file, on the text's own pieces.

The file's pre-tokenizer splits text into pieces (words with their leading
space, numbers, punctuation, white space) and merges never cross a piece, so a
text's tokens are the tokens of its pieces put together. Natural text repeats
its pieces, which makes a table of pieces already seen the fast path.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's split pattern, a fixed part of the file format.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # pieces kept per worker; past it the table starts afresh
STORED_BYTES = 64  # longer pieces are counted anew each time
NONE = (1 << 32) - 1  # stands for the token before the first
LEAF_CHARS = 1_024  # longest piece that is encoded in one go


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ship(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a few MB at most), so that workers need no copy of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=2)
def coder(definition: str) -> BytePairCoder:
    """One coder per tokenizer and Python worker."""
    return BytePairCoder(definition)


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@functools.lru_cache(maxsize=1)
def settled_characters() -> frozenset[str]:
    """Characters whose general category hasn't changed since Unicode 3.2.

    Libraries carry different Unicode versions and so disagree on which new
    characters are letters. Texts with other characters are split by the
    tokenizer library itself.
    """
    old, new = unicodedata.ucd_3_2_0.category, unicodedata.category
    chars = (chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    return frozenset(c for c in chars if old(c) != "Cn" and old(c)[0] == new(c)[0])


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """The tokens of a tokenizer file and their bytes: all that decoding needs."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if all(c in byte for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            self.ranks.pop(content.encode(), None)
        self.token_bytes = {i: data for data, i in self.ranks.items()}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any token ids; bytes that are no UTF-8 become U+FFFD and unknown ids nothing."""
        known = self.token_bytes
        return b"".join([known.get(i, b"") for i in ids]).decode(errors="replace")


class Prefixes:
    """Token counts of the prefixes of one piece, which may grow."""

    def __init__(self, coder: BytePairCoder) -> None:
        self.coder, self.data, self.counts, self.last = coder, b"", [0], [NONE]

    def add(self, text: str) -> list[int]:
        """The counts at each of the characters added."""
        coder, counts, last, first = self.coder, self.counts, self.last, len(self.data) + 1
        self.data = data = self.data + text.encode()
        for end in range(first, len(data) + 1):
            for size in coder.sizes.get(data[max(0, end - 2):end], (1,)):  # longest first
                start = end - size
                token = coder.ranks.get(data[start:end]) if start >= 0 else None
                if token is not None and coder._fit(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return [counts[i] for i in range(first, len(data)) if data[i] & 0xC0 != 0x80] + counts[-1:] if text else []


class BytePairCoder(Vocabulary):
    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.longest = max(map(len, self.ranks))
        sizes: dict[bytes, set[int]] = {}
        for token in self.ranks:
            sizes.setdefault(token[-2:], {1}).add(len(token))
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}  # of tokens, by their last two bytes
        self._library = Tokenizer.from_str(definition).pre_tokenizer
        # Merges alone: every text handed to it is a single piece.
        self._merges = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        self._plain = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self._split = regex.compile(SPLIT)
        self._space, self._ends_in_space = regex.compile(r"\s*"), regex.compile(r"\s\Z")
        self._long_space = re.compile(r"\s{%d}" % LEAF_CHARS)
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._counts: dict[str, int] = {}
        self._states: dict[bytes, int] = {}  # token count << 32 | last token
        self._fits: dict[int, bool] = {}

    # Splitting

    def parts(self, text: str) -> list[str]:
        """The text cut at the tokenizer's special strings, which are parts of their own."""
        return self._cut.split(text) if any(s in text for s in self.special) else [text]

    def pieces(self, text: str) -> list[str]:
        """The pieces within which tokens are merged."""
        return [p for part in self.parts(text) for p in ([part] if part in self.special else self._pieces(part))]

    def _settled(self, text: str) -> bool:
        return text.isascii() or settled_characters().issuperset(set(text))

    def _unsplit(self, text: str) -> bool:
        """Could the text hold a piece too long to be encoded in one go?"""
        return len(text) > LEAF_CHARS and (max(map(len, text.split()), default=0) >= LEAF_CHARS
                                           or self._long_space.search(text) is not None)

    def _pieces(self, text: str) -> list[str]:
        if self._settled(text):
            return self._split.findall(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    # Encoding

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        ids: list[int] = []
        for part in self.parts(text):
            if part in self.special:
                ids.append(self.special[part])
            elif self._settled(part) and not self._unsplit(part):
                ids += self._plain.encode_ordinary(part)
            else:
                for piece in self._pieces(part):
                    ids += self.encode_long(piece)
        return np.array(ids, np.int32)

    def encode_long(self, piece: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Tokens of one unsplit piece: its leaves are encoded side by side, then joined pairwise up a tree."""
        if len(piece) <= leaf:
            return self._merges.encode_ordinary(piece)
        parts = self._merges.encode_ordinary_batch([piece[i:i + leaf] for i in range(0, len(piece), leaf)], num_threads=2)
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two encoded texts put together, by encoding a window around the join again.

        A sequence of tokens is the encoding of its text if every two neighbours
        are the encoding of theirs. So once the window begins and ends with the
        token that stood there before, both sides agree and the rest can't change.
        """
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            try:
                window = self._merges.encode_ordinary(self.text_of(a + b))
            except UnicodeDecodeError:  # the window begins or ends inside a character
                width += 1
                continue
            if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def text_of(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode()

    # Prefix counts
    #
    # The last token of a prefix is the one that ends there and fits the last
    # token of the shorter prefix before it; exactly one does. So each prefix
    # takes one step from a shorter one. Words begin alike, and what is stored
    # for the prefixes of one serves the others.

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        known, learn = self._counts, self._learn
        return sum([known.get(p) or learn(p) for p in self.pieces(text)])

    def _learn(self, piece: str) -> int:
        """Tokens of one piece."""
        if piece in self.special:
            return 1
        data = piece.encode()
        if len(data) > STORED_BYTES:
            return self.prefixes(piece)[-1]
        if len(self._counts) >= REMEMBERED:
            self._counts.clear()
        if len(self._states) >= 2 * REMEMBERED:
            self._states.clear()
        n = self._counts[piece] = self._state(data) >> 32
        return n

    def _state(self, data: bytes) -> int:
        """Token count and last token of a short prefix of some piece."""
        known, ranks = self._states, self.ranks
        for start in range(max(0, len(data) - self.longest), len(data)):
            token = ranks.get(data[start:])
            if token is not None:
                head = data[:start]
                before = (known.get(head) or self._state(head)) if head else NONE
                if self._fit(before & NONE, token):
                    state = known[data] = ((before >> 32) + 1) << 32 | token
                    return state
        raise ValueError(f"the tokenizer has no token for {data!r}")

    def prefixes(self, piece: str) -> list[int]:
        """Token counts of a piece's prefixes of 1, 2, ... characters."""
        return Prefixes(self).add(piece)

    def _fit(self, last: int, token: int) -> bool:
        """Are these two tokens (the first may be NONE) the encoding of their bytes?"""
        pair = last << 32 | token
        ok = self._fits.get(pair)
        if ok is None:
            tokens = [token] if last == NONE else [last, token]
            if len(self._fits) >= 4 * REMEMBERED:
                self._fits.clear()
            ok = self._fits[pair] = self.merge(b"".join(map(self.token_bytes.__getitem__, tokens))) == tokens
        return ok

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE of a few bytes: merge the neighbours of lowest rank until none can be merged."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def walk(self, text: str):
        """For each prefix of 1, 2, ... characters, its token count as a text of its own.

        Yields the counts a piece at a time. Where the cut changes how the text
        is split, the end of the prefix is counted anew: white space before a
        word, contractions, special strings.
        """
        base = 0  # tokens before the piece
        run, run_base = None, 0  # white space that ends before the piece, and the tokens before it
        before = ("", 0)  # the piece before, and the tokens before that
        for piece in self.pieces(text):
            if piece in self.special:
                yield [before[1] + self.count(before[0] + piece[:k]) for k in range(1, len(piece))] + [base + 1]
                run, before = None, ("", base + 1)
                base += 1
                continue
            own = Prefixes(self)
            counts = [base + c for c in own.add(piece)]
            before, base, start = (piece, base), counts[-1], base
            space = self._space.match(piece).end()
            if run is not None:  # the text could end here, and all of its white space would be one piece
                counts[:space] = [run_base + c for c in run.add(piece[:space])]
            elif space == len(piece):
                run, run_base = own, start
            if space < len(piece):
                run = None
            if piece in ("'re", "'ve", "'ll"):
                counts[1] = start + 2
            yield counts

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Token count, and characters of the longest prefix that has at most ``budget`` tokens."""
        pieces = self.pieces(text)
        known, learn = self._counts, self._learn
        ends = list(accumulate([known.get(p) or learn(p) for p in pieces]))
        total = ends[-1] if ends else 0
        if total <= budget:
            return total, len(text)
        # Only the pieces around the budget matter; they are walked from a place where no white space is cut.
        over = bisect_right(ends, budget)
        first = max(0, over - 1)
        while first and self._ends_in_space.search(pieces[first - 1]):
            first -= 1
        base = ends[first - 1] if first else 0
        counts = [c for part in self.walk("".join(pieces[first:over + 2])) for c in part]
        fit = max([k + 1 for k, c in enumerate(counts) if base + c <= budget], default=0)
        return total, sum(map(len, pieces[:first])) + fit
