"""Finding and redacting credentials in texts, with built-in functions only."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm import trigram_index
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import evaluate_once
from tastemesh.operators.keyed import broadcast_if_small

PLACEHOLDER = "[REDACTED]"

_CHUNK_CHARACTERS = 256
_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: int, rule: int, end: int>>)"


class SecretRule(NamedTuple):
    """A kind of secret.

    Attributes:
        pattern: a regular expression, in the syntax that Java and Python share, which cannot match
            the empty string. Its matches are the leftmost ones that do not overlap.
        keep: a second expression that must be found within a match, or the match is dropped.
    """

    kind: str
    pattern: str
    keep: str | None = None


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"

# Assigned credentials, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        f"(?i){_ASSIGNMENT}({_VALUE}+)",
        keep=f"(?i)^{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# A private key runs to its closing marker. If that is lost, it runs over every line that is a
# header or Base64, however the lines are escaped or quoted; a short word before others is prose.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""(?:[\s"',>#]|\\+[nrt]|\+\s)*+"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_KEY_LINE = (
    rf"{_KEY_GAP}(?:{_KEY_HEADER}|{_BASE64}{{16,}}+|{_BASE64}++(?:(?<==)|(?!\x20\w)))"
)

# Published formats of private keys, access tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:(?>[\s\S]*?-----)END {_KEY_LABEL}|(?:{_KEY_LINE})*+)",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[0-9]{8,}-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """(doc_id, spans) for every row; spans are (kind, start, end), by start and then by rule.

    Offsets count code points from 0, the end exclusive. Spans of different rules may overlap. A
    rule is tried only on the documents that its trigram query selects, or on all if it has no
    mandatory trigram. Null and empty texts have no spans. Repeated rows and null ids are scanned
    like any other. A very long text is scanned whole, at the cost of as many bytes of short ones.

    Args:
        index: stored ``trigram_index.postings`` of these documents, for a corpus that is searched
            often. Without it, just the postings that the rules need are built.
    """
    scanned = _scan_documents(documents.select("doc_id", "text"), rules, index)
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def named(span: Column) -> Column:
        edges = (span[edge].alias(edge) for edge in ("start", "end"))
        return F.struct(kinds[span["rule"]].alias("kind"), *edges)

    return scanned.select("row.doc_id", F.transform("spans", named).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Every row with all its columns, each secret in its ``text`` replaced by the placeholder.

    Overlapping spans give one placeholder. Texts without secrets, null ones too, stay as they are.
    """
    text, spans = F.col("row.text"), F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    row = F.col("row").withField("text", redacted)
    return (
        _scan_documents(documents, rules, None).select(row.alias("row")).select("row.*")
    )


def _scan_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """(row, spans): each input row as a struct, and its sorted (start, rule, end)."""
    derived = (trigram_index.build_trigram_query(rule.pattern) for rule in rules)
    queries = {f"rule_{number}": query for number, query in enumerate(derived) if query}
    rows = documents.select(
        F.struct("*").alias("row"),
        trigram_index.doc_segment().alias("segment"),
        trigram_index.doc_bitmask().alias("bit"),
    )
    if queries:
        if index is None:
            index = trigram_index.postings(
                documents, trigram_index.extract_query_trigrams(*queries.values())
            )
        selected = materialize_to_parquet(
            trigram_index.find_candidates(index, queries), "secret-candidates"
        )
        rows = rows.join(broadcast_if_small(selected), "segment", "left")

    found = [F.expr(_EMPTY_SPANS_SQL)]
    for number, rule in enumerate(rules):
        spans = _spans(F.col("row.text"), rule, number)
        if f"rule_{number}" in queries:
            spans = F.when(F.col(f"rule_{number}").bitwiseAND(F.col("bit")) != 0, spans)
        found.append(F.coalesce(spans, F.expr(_EMPTY_SPANS_SQL)))
    return rows.select("row", F.sort_array(F.concat(*found)).alias("spans"))


def _spans(text: Column, rule: SecretRule, number: int) -> Column:
    """One rule's spans, or null. A match ends where it and all text before it add up to."""

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, _prefix_scan(lengths, operator.add), span)
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda kept: kept.isNotNull())
        )

    def span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        found = F.struct(start, F.lit(number).alias("rule"), end.alias("end"))
        return F.when(match.rlike(rule.keep), found) if rule.keep else found

    return evaluate_once(F.regexp_extract_all(text, F.lit(rule.pattern), 0), located)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """The parts that no span covers, joined by the placeholder."""
    covered_to = _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    starts = F.concat(F.array(F.lit(0)), covered_to)
    ends = F.concat(
        F.transform(spans, lambda span: span["start"]), F.array(F.length(text))
    )

    # A substring is found by counting characters from the start, so it is cut from short pieces.
    def joined(stretches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(at / _CHUNK_CHARACTERS).cast("int") for at in (start, end)
            )
            around = F.array_join(F.slice(stretches, first + 1, last - first + 1), "")
            return F.when(
                start <= end, around.substr(start % _CHUNK_CHARACTERS + 1, end - start)
            )

        return F.array_join(F.zip_with(starts, ends, between), placeholder)

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0), joined
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an integer array by doubling, in n log n steps instead of n²."""

    def doubled(so_far: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return F.transform(
            so_far,
            lambda x, i: F.when(i >= reach, combine(x, so_far[i - reach])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array.cast("array<int>"), doubled)

    return evaluate_once(values, scan)
