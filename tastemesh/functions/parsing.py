"""Column expressions that parse and validate single lines of the three input formats.

Each format is defined once and shared by the loaders, the quarantine and the stream. Spark's CSV
reader is too permissive: it accepts NaN, ``4d`` and unclosed quotes, and it skips blank lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_finite
from tastemesh.functions.vectors import all_finite

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_INTEGER = r"\s*+[+-]?[0-9]++\s*+"
_DECIMAL = r"\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
_QUOTED_TITLE = r'"((?:[^"]++|"")*+)"(?:,|\z)'
_PLAIN_TITLE = r'(?!")([^,]*+)'

_RATING_LINE = rf"\A{_INTEGER},{_INTEGER},{_DECIMAL}(?:,|\z)"
_MOVIE_LINE = rf"\A({_INTEGER}),(?:{_QUOTED_TITLE}|{_PLAIN_TITLE})"
_MATRIX_CHARACTERS = r"\A[0-9,.eE+\-\s]*+\z"
_BLANK_LINE = r"\A\s*+\z"


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty or contains only ASCII whitespace."""
    return line.isNull() | line.rlike(_BLANK_LINE)


def parse_rating(line: Column) -> Column:
    """Parse the first three fields into ``struct<user_id, movie_id, rating>``; null if malformed.

    Quoting is not supported, and extra fields are ignored.
    """
    fields = F.when(line.rlike(_RATING_LINE), F.split(line, ",", 4))
    user_id = F.get(fields, 0).try_cast("long")
    movie_id = F.get(fields, 1).try_cast("long")
    rating = F.get(fields, 2).try_cast("double")
    record = F.struct(
        user_id.alias("user_id"), movie_id.alias("movie_id"), rating.alias("rating")
    )
    return F.when(
        user_id.isNotNull() & movie_id.isNotNull() & is_finite(rating), record
    )


def parse_movie(line: Column) -> Column:
    """Parse the first two CSV fields into ``struct<movie_id, title>``; null if malformed.

    The title is unquoted and otherwise unchanged. An empty title becomes null.
    """
    movie_id, quoted, plain = (
        F.regexp_extract(line, _MOVIE_LINE, group) for group in (1, 2, 3)
    )
    movie_id = movie_id.try_cast("long")
    title = F.nullif(
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), plain), F.lit("")
    )
    return F.when(
        movie_id.isNotNull(), F.struct(movie_id.alias("movie_id"), title.alias("title"))
    )


def parse_cells(line: Column) -> Column:
    """Parse a matrix line into ``array<double>``; null unless every field is a finite decimal."""
    cells = F.split(line, ",").try_cast("array<double>")
    return F.when(all_finite(cells) & line.rlike(_MATRIX_CHARACTERS), cells)
