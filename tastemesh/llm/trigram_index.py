"""An inverted index of trigrams, which tells the documents that a regular expression could match.

After Cox, "Regular Expression Matching with a Trigram Index" (2012). Built-in functions only.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.words import evaluate_once, text_or_empty

# A part of a pattern is spelled out as alternatives only while they are this few.
_MAX_EXPANSIONS = 16
_CHUNK_BYTES = 1024
_SEGMENT_BITS = 6


class BooleanQuery(NamedTuple):
    """A query that needs all of its terms, or any; they are trigrams or further queries."""

    needs_all: bool
    terms: tuple


# A query is a trigram, a combination, or None, which every text satisfies.
Query = str | BooleanQuery | None


def build_trigram_query(pattern: str) -> Query:
    """What the lower-cased text of any match must contain; None if no trigram is mandatory."""
    return _build_sequence_query(syntax.parse(pattern))


def extract_query_trigrams(*queries: Query) -> set[str]:
    """The trigrams that the queries mention."""
    found = (
        extract_query_trigrams(*q.terms) if isinstance(q, BooleanQuery) else {q}
        for q in queries
        if q
    )
    return set().union(*found)


def postings(documents: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """The index (trigram, segment, members) of the lower-cased texts' byte trigrams.

    A posting list is cut into segments of 64 consecutive ids, each a bitmap, so a frequent trigram
    makes no large group. Rows with one ``doc_id`` share a bit, and null ids that of id 0: this can
    add candidates but never loses one. ``only`` limits the index to the trigrams of known queries.
    """

    def stretches(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data) - 2, F.lit(_CHUNK_BYTES))
        each = F.transform(
            starts, lambda at: F.substring(data, at, F.lit(_CHUNK_BYTES + 2))
        )
        return F.when(F.length(data) > 2, each)

    # A binary column would be copied whole for every stretch that mentions it.
    cut = evaluate_once(F.lower(text_or_empty()).cast("binary"), stretches)
    found = (
        documents.select("doc_id", F.explode(cut).alias("text"))
        .selectExpr("*", "explode(sequence(1, length(text) - 2)) AS at")
        .select("doc_id", F.expr("string(substring(text, at, 3))").alias("trigram"))
    )
    if only is not None:
        found = found.filter(F.col("trigram").isin(sorted(only)))
    lists = found.groupBy("trigram", doc_segment().alias("segment"))
    return lists.agg(F.bit_or(doc_bitmask()).alias("members"))


def find_candidates(
    index: DataFrame, queries: Mapping[str, str | BooleanQuery]
) -> DataFrame:
    """For each ``segment`` that has a candidate, a bitmap of them for each of the named queries."""
    wanted = index.filter(
        F.col("trigram").isin(sorted(extract_query_trigrams(*queries.values())))
    )
    lists = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    segments = wanted.groupBy("segment").agg(lists.alias("lists"))

    def members(query: Query) -> Column:
        if not isinstance(query, BooleanQuery):
            return F.coalesce(F.try_element_at("lists", F.lit(query)), F.lit(0))
        if query.needs_all:
            return reduce(lambda a, b: a.bitwiseAND(b), map(members, query.terms))
        return reduce(lambda a, b: a.bitwiseOR(b), map(members, query.terms))

    found = segments.select(
        "segment", *(members(q).alias(name) for name, q in queries.items())
    )
    return found.filter(reduce(operator.or_, (F.col(name) != 0 for name in queries)))


def doc_segment() -> Column:
    """The segment of a row's ``doc_id``."""
    return F.shiftright(F.coalesce("doc_id", F.lit(0)).cast("long"), _SEGMENT_BITS)


def doc_bitmask() -> Column:
    """The bitmap in which only the bit of a row's ``doc_id`` is set."""
    return F.expr(f"shiftleft(1L, int(coalesce(doc_id, 0) & {2**_SEGMENT_BITS - 1}))")


def _all_of(terms: Iterable[Query]) -> Query:
    return _combine_terms(True, [term for term in terms if term is not None])


def _any_of(terms: Iterable[Query]) -> Query:
    terms = list(terms)
    return None if None in terms else _combine_terms(False, terms)


def _combine_terms(needs_all: bool, terms: list[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return BooleanQuery(needs_all, terms) if len(terms) > 1 else next(iter(terms), None)


def _contains_any(strings: set[str]) -> Query:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _build_sequence_query(parts: Iterable[tuple]) -> Query:
    """Spell out each stretch of a sequence that has few spellings, and demand one from each."""
    terms, stretch = [], {""}
    for kind, value in parts:
        spellings = _expand_node(kind, value)
        if longer := _concat_expansions(stretch, spellings):
            stretch = longer
            continue
        terms.append(_contains_any(stretch))
        stretch = spellings or {""}
        if spellings:
            continue
        if kind is syntax.SUBPATTERN:
            terms.append(_build_sequence_query(value[-1]))
        elif kind is syntax.BRANCH:
            terms.append(_any_of(map(_build_sequence_query, value[1])))
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
            terms.append(_build_sequence_query(value[-1]))
    return _all_of([*terms, _contains_any(stretch)])


def _expand_node(kind, value) -> set[str] | None:
    """Every lower-cased string that one part can match, if they are few and plain ASCII."""
    if kind is syntax.AT:
        return {""}
    if kind is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is syntax.RANGE and value[1] < 128:
        return _union_expansions(
            [{chr(code).lower() for code in range(value[0], value[1] + 1)}]
        )
    if kind is syntax.IN:
        return _union_expansions([_expand_node(*member) for member in value])
    if kind is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if kind is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[1]])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[:2] == (0, 1):
        return _union_expansions([{""}, _expand_sequence(value[-1])])
    return None


def _expand_sequence(parts: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*part) for part in parts), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions([{head + tail for head in heads for tail in tails}])
        if heads and tails
        else None
    )


def _union_expansions(options: list[set[str] | None]) -> set[str] | None:
    if None in options:
        return None
    spellings = set().union(*options)
    return spellings if len(spellings) <= _MAX_EXPANSIONS else None
