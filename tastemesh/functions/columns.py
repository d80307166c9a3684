"""Scalar expressions shared by the operators, independent of ANSI mode and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.settings import MIN_RATING, RANKING_DECIMALS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def is_rated(rating: Column, threshold: float = MIN_RATING) -> Column:
    """Return whether a value counts as rated: at least ``threshold``, by default the minimum rating."""
    return rating >= threshold


def ranking_key(score: Column) -> Column:
    """Quantise a score to ``RANKING_DECIMALS`` decimal places, so summation order cannot break ties."""
    return F.rint(score * 10.0**RANKING_DECIMALS)


def stable_hash(*parts: Column) -> Column:
    """Return the first 32 bits of the MD5 hash of the colon-joined parts.

    Used in place of a random number, as it is deterministic across runs, partitionings and retries.
    """
    hash_input = F.concat_ws(":", *[part.cast("string") for part in parts])
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("long")


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def pair_count(size: Column) -> Column:
    """Compute ``size * (size - 1) / 2`` exactly, without overflowing the intermediate product."""
    decimal_size = size.cast("decimal(12,0)")
    return (decimal_size * (decimal_size - 1) / 2).cast("long")
