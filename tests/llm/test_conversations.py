"""Tests for conversation repair against a pure-Python reference search. All turns are synthetic."""

import os.path
import random
from functools import reduce
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tastemesh.llm import audit_trails, conversations
from tastemesh.llm.audit_trails import (
    FINAL_EDITS,
    ALLOWED_NEXT_ROLES,
    Trail,
    compose_paths,
    passages,
    select_best_paths,
)
from tastemesh.llm.conversations import ConversationRepair, compute_transcript_digests
from tests.llm import corpus, repairs

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]
TEXTS = [
    "Hello.",
    "Why? \n",
    "Cut o",
    "Ends in a wide space.　",
    "",
    " \t\x0b",
    None,
    "😀!",
]


def make_random_turns(conv_id: int | None, n_turns: int) -> list[tuple]:
    rng = random.Random(f"{conv_id}")
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn // 2, None]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, *[f"Line {turn}."] * 12]),
        )
        for turn in range(n_turns)
    ]


ROWS = [
    *(
        row
        for conv_id in range(150)
        for row in make_random_turns(conv_id, 1 + conv_id % 9)
    ),
    *make_random_turns(-1, 400),
    *make_random_turns(None, 6),
    *[(2**62, 7, "user", "Again.")] * 60,
    (500, 0, "user", "x" * 300_000 + "."),
    (500, 9, "user", "x" * 300_000 + "!"),
    (501, None, "system", "Alone."),
]


def create_turns_df(spark, rows):
    conflicting_columns = (
        "seq",
        "digest",
        "fault",
        "initial",
        "cost",
        "audit",
        "edit",
        "position",
        "end",
    )
    return corpus.table(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def audit_in_chunks(initials: str, faults: str, chunk_size: int) -> tuple[int, str]:
    chunks = [
        slice(start, start + chunk_size)
        for start in range(0, len(initials), chunk_size)
    ]
    chunk_paths = [
        [p for s in ALLOWED_NEXT_ROLES for p in passages(initials[c], faults[c], s)]
        for c in chunks
    ]
    best_paths = [
        paths[choice]
        for paths, choice in zip(
            chunk_paths, select_best_paths(chunk_paths), strict=True
        )
    ]
    final_edits = FINAL_EDITS[best_paths[-1].exit]
    return (
        sum(p.cost for p in best_paths) + 2 * len(final_edits),
        "".join(p.audit for p in best_paths) + final_edits,
    )


@pytest.mark.parametrize("modulus", [1, 3, 2**61 - 1])
def test_trails_compare_like_strings_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "_HASH_MODULUS", modulus)
    rng, trails = random.Random(0), {"": Trail()}
    for _ in range(1_500):
        audit = rng.choice(list(trails)[-8:])
        edit = rng.choice("DIKR")
        trails.setdefault(audit + edit, Trail(trails[audit], edit))
    for a, b in (rng.choices(list(trails), k=2) for _ in range(2_000)):
        assert trails[a].common_length(trails[b]) == len(os.path.commonprefix([a, b]))
        assert (trails[a] < trails[b]) == (a < b) and str(trails[a]) == a


@pytest.mark.parametrize("n_own, most_jumps", [(2, 12), (20_000, 120)])
def test_trail_comparison_is_logarithmic_in_divergent_suffix_length(
    monkeypatch, n_own, most_jumps
):
    common_prefix = reduce(Trail, "K" * 20_000, Trail())
    a, b = (reduce(Trail, edit * n_own, common_prefix) for edit in "DR")
    assert a < b
    calls, original_ancestor = [], Trail.ancestor
    monkeypatch.setattr(
        Trail, "ancestor", lambda *args: calls.append(args) or original_ancestor(*args)
    )
    assert a.common_length(b) == common_prefix.length and len(calls) <= most_jumps


@pytest.mark.parametrize("size", [1, 4])
def test_chunked_audit_matches_reference_for_all_short_conversations(size):
    turn_types = [*product("sua?", "-t"), ("u", "b")]
    for rows in (
        rows for length in range(1, 5) for rows in product(turn_types, repeat=length)
    ):
        initials, faults = map("".join, zip(*rows, strict=True))
        expected = repairs.find_min_cost_repair(
            [(initial, "") for initial in initials], faults
        )
        assert audit_in_chunks(initials, faults, size) == expected[:2]


@pytest.mark.parametrize(
    "initials, faults, expected",
    [
        ("sua", "---", (0, "KKK")),
        ("s", "-", (3, "D")),
        ("uu", "--", (2, "KR")),
        ("uua", "--t", (3, "KIKK")),
        ("aua", "-d-", (5, "RDK")),
        ("au", "--", (4, "IKKI")),
    ],
)
def test_audits_match_hand_computed_examples(initials, faults, expected):
    assert audit_in_chunks(initials, faults, 2) == expected


@pytest.mark.parametrize("n_runs", [1, 2, 5])
def test_composed_chunk_paths_match_unchunked_paths(n_runs):
    rng = random.Random(n_runs)
    chunks = [slice(3 * i, 3 * i + 3) for i in range(n_runs)]
    for _ in range(200):
        initials, faults = (
            "".join(rng.choices(alphabet, k=3 * n_runs))
            for alphabet in ("sua?", "---tbd")
        )
        chunk_paths = [
            [p for s in ALLOWED_NEXT_ROLES for p in passages(initials[c], faults[c], s)]
            for c in chunks
        ]
        composed_paths = [
            composed._replace(
                audit="".join(
                    paths[choice].audit for paths, choice in zip(chunk_paths, choices)
                )
            )
            for composed, choices in compose_paths(chunk_paths)
        ]
        for entry_state in ALLOWED_NEXT_ROLES:
            assert [p for p in composed_paths if p.entry == entry_state] == passages(
                initials, faults, entry_state
            )


@pytest.mark.parametrize("run_turns, chain_runs", [(7, 256), (7, 5), (2_048, 256)])
def test_repair_matches_reference_on_edge_case_and_long_conversations(
    spark, monkeypatch, run_turns, chain_runs
):
    original_legs = conversations._legs

    def legs_with_size_check(runs):
        if len(runs) > chain_runs:
            raise ValueError(f"{len(runs)} runs met in one row")
        return original_legs(runs)

    monkeypatch.setattr(conversations, "CHAIN_RUNS", chain_runs)
    monkeypatch.setattr(conversations, "_legs", legs_with_size_check)
    repair = ConversationRepair(create_turns_df(spark, ROWS), run_turns)
    expected_reports = []
    expected_turns = []
    expected_digests = []
    for conv_id, rows in repairs.group_by_conversation(ROWS).items():
        report, messages = repairs.report_and_repair(rows)
        expected_reports.append((conv_id, *report))
        edits = report[-1].replace("D", "")
        expected_turns += [
            (conv_id, n, *message, edits[n]) for n, message in enumerate(messages)
        ]
        transcript = "\n".join(map(":".join, messages)).encode()
        expected_digests += [(conv_id, sha256(transcript).hexdigest())] * bool(messages)
    assert corpus.collect_sorted_rows(repair.report()) == corpus.sort_rows(
        expected_reports
    )
    assert corpus.collect_sorted_rows(repair.turns()) == corpus.sort_rows(
        expected_turns
    )
    assert corpus.collect_sorted_rows(
        compute_transcript_digests(repair.turns())
    ) == corpus.sort_rows(expected_digests)


def test_conversation_can_span_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_random_turns(1, 200),
        *[(1, 50, "user", "Again.")] * 200,
        *make_random_turns(2, 5),
    ]
    report_df = ConversationRepair(create_turns_df(spark, rows)).report()
    grouped_turns = repairs.group_by_conversation(rows).items()
    assert corpus.collect_sorted_rows(report_df) == [
        (i, *repairs.report_and_repair(t)[0]) for i, t in grouped_turns
    ]


def test_gap_count_is_null_on_int64_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert ConversationRepair(create_turns_df(spark, rows)).report().first()[1::6] == (
        None,
        "KK",
    )


def test_empty_input_returns_empty_output(spark):
    repair = ConversationRepair(create_turns_df(spark, []))
    assert (
        repair.report().isEmpty()
        and compute_transcript_digests(repair.turns()).isEmpty()
    )
