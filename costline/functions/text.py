"""Text expressions: title case, normalised keys and avatar colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Palette of profile avatar colours, in the order the app declares them.
AVATAR_COLORS = ("#5BA8D4", "#3E9C6D", "#E8A33D", "#9B8CD4", "#D14A3C", "#B9C62A")

# Colour shown for a note whose author has no profile.
FALLBACK_AUTHOR_COLOR = "#5A7391"

_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(s: Column | str) -> Column:
    """Upper-case the first character of each run of letters and digits.

    The rest of each run is lower-cased and every other character is kept, so
    ``ann.lee o'brien`` becomes ``Ann.Lee O'Brien`` (Spark's ``initcap`` only
    splits on spaces). NULL stays NULL and an empty string stays empty.
    """
    s = _col(s)
    runs = F.regexp_extract_all(s, F.lit(_RUNS), 0)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(s.isNotNull(), F.array_join(cased, ""))


def normalize_key(s: Column | str) -> Column:
    """Trim, collapse inner runs of (Unicode) white space to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(s), r"(?U)\s+", " ")))


def spread_nulls(key: Column | str, row_id: Column | str) -> Column:
    """A left join's key, with a value of its own for each row where it is NULL.

    The value matches nothing, as NULL does, but rows without a key are shuffled
    to all tasks instead of one.
    """
    return F.coalesce(_col(key), F.concat(F.lit("\x00"), _col(row_id)))


def avatar_color(user_id: Column | str) -> Column:
    """A palette colour fixed per id: the first 32 bits of md5(id) modulo 6."""
    bucket = F.conv(F.substring(F.md5(_col(user_id).cast("string")), 1, 8), 16, 10)
    idx = F.pmod(bucket.cast("bigint"), F.lit(len(AVATAR_COLORS))) + 1
    return F.element_at(F.array(*[F.lit(c) for c in AVATAR_COLORS]), idx.cast("int"))
