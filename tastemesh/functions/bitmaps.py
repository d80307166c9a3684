"""Bitmap filter: fixed-size signatures that bound the overlap between two rating histories.

Each movie is hashed to one bit. Every shared movie contributes a shared bit unless it collides with
another, and a subset of a history never has more collisions than the full history (Sandes, Teodoro
and Melo, 2020). Each bitmap covers a suffix of a history, so it also acts as a positional filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(4))

BITMAP_COLUMNS = (*_WORD_COLUMNS, "collisions")


def build_suffix_bitmaps(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per ``place`` and ``movie_id``, with a bitmap of the suffix.

    ``BITMAP_COLUMNS`` summarise the movies after that position, and ``after`` is their count.
    The cost is quadratic in history length, and a long history would saturate its bitmap anyway.
    """
    bits_expr = f"transform(reverse(movie_ids), m -> int(pmod(xxhash64(m), {64 * len(_WORD_COLUMNS)})))"
    suffix_word_exprs = (
        "aggregate(bits, array(0L), (later, bit) -> array_prepend("
        f"later, later[0] | if(bit div 64 = {i}, shiftleft(1L, bit), 0L))) AS {word}"
        for i, word in enumerate(_WORD_COLUMNS)
    )
    bit_count_expr = " + ".join(f"bit_count({word})" for word in _WORD_COLUMNS)
    return (
        histories.selectExpr("*", f"{bits_expr} AS bits")
        .selectExpr(*histories.columns, *suffix_word_exprs)
        .selectExpr("*", "posexplode(movie_ids) AS (place, movie_id)")
        .selectExpr(
            *histories.columns,
            "place",
            "movie_id",
            "size(movie_ids) - place - 1 AS after",
            *(f"{word}[place + 1] AS {word}" for word in _WORD_COLUMNS),
        )
        .selectExpr("*", f"after - ({bit_count_expr}) AS collisions")
    )


def overlap_upper_bound(left: str, right: str) -> Column:
    """Return an upper bound on the number of shared movies, from two aliased tables' bitmaps."""
    common_bits_expr = " + ".join(
        f"bit_count({left}.{word} & {right}.{word})" for word in _WORD_COLUMNS
    )
    return F.expr(f"{common_bits_expr} + least({left}.collisions, {right}.collisions)")
