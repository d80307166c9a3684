"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

Turns are sorted without their full text and split into chunks of bounded length. Each chunk is
solved for every possible entry state, and only the resulting costs are aggregated per conversation,
hierarchically if there are many chunks. This tolerates arbitrary skew in conversation size.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm import audit_trails
from tastemesh.llm.audit_trails import BLANK, DUPLICATE, SOUND, TRUNCATED, RepairPath
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import counts_to_offsets, utf8_bytes
from tastemesh.sources.tables import arrow_schema

TURNS_PER_CHUNK = 2_048
CHAIN_RUNS = 256

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PREFIX_LENGTH = 64
_DIGESTS_PER_BATCH = 10_000
_REPAIR_PATHS_SCHEMA = (
    "array<struct<entry string, exit string, cost long, n_turns long, audit string>>"
)
_COMPOSED_PATHS_SCHEMA = (
    "array<struct<entry string, exit string, cost long, n_turns long, "
    "choices array<int>, starts array<long>>>"
)
_PATH_SEGMENTS_SCHEMA = (
    "array<struct<choice int, start long, total long, ending string>>"
)
_EDIT_STEPS_SCHEMA = "conv_id long, total long, position long, seq long, edit byte"


class ConversationRepair:
    """Compute the minimum-cost repair of each conversation in a (conv_id, turn, role, text) table.

    Each row gets at most one fault, the first that applies: *blank* if its text is only whitespace,
    *duplicate* if its role and text occurred earlier, and *truncated* if the text does not end in
    one of ``.!?``. Keeping a row costs 0, changing its role to user or assistant costs 2, and
    deleting it costs 3. Blanks and duplicates must be deleted, and retaining a truncated row costs
    1 extra. Inserting an empty turn costs 2. Roles are identified by their first character.

    A null role or text is treated as empty, and null ids form one conversation. Rows are ordered by
    turn, nulls first, with ties broken by role, then text prefix, then digest. Texts are hashed in
    full regardless of length. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, turns: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK):
        role, text = (
            F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
        )
        rows = turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text
        )
        content = F.concat_ws(":", F.length("role"), "role", "text")
        self._rows = rows.withColumn("digest", F.unhex(F.sha2(content, 256)))
        self._ordered = materialize_to_parquet(_sort_turns(self._rows), "turn-order")
        chunks = materialize_to_parquet(
            _solve_chunks(_flag_duplicates(self._ordered), turns_per_chunk), "turn-runs"
        )
        self._runs = materialize_to_parquet(
            _attach_best_paths(chunks, turns_per_chunk), "turn-edits"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts and repair edits.

        ``gaps`` counts the missing turn numbers between the lowest and highest turn, and is null on
        64-bit overflow. ``blank``, ``duplicate`` and ``truncated`` count rows, and ``illegal``
        counts invalid role transitions. ``audit`` is the minimum-``cost`` edit sequence, one letter
        per edit; ties go to the sequence that sorts first in ASCII order.
        """
        window = Window.partitionBy("conv_id").orderBy("first_seq")
        roles = F.concat_ws(
            "", F.right(F.lag("initials").over(window), F.lit(1)), "initials"
        )
        continued = F.coalesce(
            F.lag("last").over(window) == F.col("first"), F.lit(False)
        )
        chunks = self._runs.withColumns(
            {"roles": roles, "continued": continued.cast("int")}
        )
        gaps_sql = "CAST(max(last) AS decimal(20, 0)) - min(first) + 1 - sum(n_numbers - continued)"
        faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        audits = F.sort_array(F.collect_list(F.struct("first_seq", "audit")))["audit"]
        return chunks.groupBy("conv_id").agg(
            F.expr(f"try_cast(coalesce({gaps_sql}, 0) AS long) AS gaps"),
            *(
                F.expr(f"sum(regexp_count(faults, '{code}')) AS {name}")
                for name, code in faults.items()
            ),
            F.expr(
                "sum(length(roles) - 1 - regexp_count(roles, '[sa](?=u)|u(?=a)')) AS illegal"
            ),
            F.sum("cost").alias("cost"),
            F.array_join(audits, "").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations as (conv_id, turn, role, text, edit), with 0-based turns.

        ``edit`` is K for a kept row, R for a row whose role changed and I for an inserted row.
        """
        steps = self._runs.select("conv_id", "total", "start", "first_seq", "audit")
        steps = steps.mapInArrow(_explode_edits, _EDIT_STEPS_SCHEMA).withColumn(
            "edit", F.char("edit")
        )
        digests = self._ordered.select("seq", "digest")
        texts = self._rows.selectExpr(
            "struct(conv_id, digest) AS content", "role", "text"
        )
        retained = steps.filter("edit <> 'I'").join(digests, "seq")
        retained = retained.withColumn("content", F.struct("conv_id", "digest"))
        rows = retained.join(texts.dropDuplicates(["content"]), "content")
        expected_role = "if((total - position) % 2 = 1, 'assistant', 'user')"
        return rows.unionByName(
            steps.filter("edit = 'I'"), allowMissingColumns=True
        ).selectExpr(
            "conv_id",
            "position AS turn",
            f"if(edit = 'K', role, {expected_role}) AS role",
            "coalesce(text, '') AS text",
            "edit",
        )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return (conv_id, sha256), hashing each conversation's newline-joined ``role:text`` lines.

    SHA-256 cannot be parallelized, so each conversation is streamed through a single task without
    being loaded fully into memory.
    """
    schema = arrow_schema("conv_id long, sha256 string")

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(batches)
        while rows := list(islice(results, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = sorted_turns.selectExpr(
        "conv_id", "binary(concat(role, ':', text)) AS line"
    )
    return lines.mapInArrow(hash_partition, "conv_id long, sha256 string")


def _sort_turns(rows: DataFrame) -> DataFrame:
    """Return sorted (seq, conv_id, turn, digest, initial, fault); ``seq`` is consecutive per partition."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    projected = rows.withColumn("end", last_char).selectExpr(
        "conv_id",
        "turn",
        "role",
        f"left(text, {_PREFIX_LENGTH}) AS opening",
        "digest",
        # Salt the sort key so that a heavily duplicated row can span several partitions.
        "spark_partition_id() AS origin",
        f"if(end = '', '{BLANK}', if(end IN ('.', '!', '?'), '{SOUND}', '{TRUNCATED}')) AS fault",
    )
    return projected.orderBy(projected.columns[:-1]).selectExpr(
        "monotonically_increasing_id() AS seq",
        "conv_id",
        "turn",
        "digest",
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial",
        "fault",
    )


def _flag_duplicates(sorted_turns: DataFrame) -> DataFrame:
    first_occurrences = sorted_turns.groupBy("conv_id", "digest").agg(
        F.min("seq").alias("seq")
    )
    flagged = sorted_turns.join(
        first_occurrences.selectExpr("seq", "true AS is_new"), "seq", "left"
    )
    fault = f"if(is_new OR fault = '{BLANK}', fault, '{DUPLICATE}')"
    return flagged.withColumn("fault", F.expr(fault))


def _solve_chunks(rows: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Return each chunk's role and fault strings, turn number statistics and candidate repair paths."""
    chunks = rows.groupBy("conv_id", F.expr(f"seq div {turns_per_chunk}")).agg(
        F.min("seq").alias("first_seq"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).alias("n_numbers"),
        F.sort_array(F.collect_list(F.struct("seq", "initial", "fault"))).alias("rows"),
    )
    pattern_exprs = (
        "array_join(rows.initial, '') AS initials",
        "array_join(rows.fault, '') AS faults",
    )
    chunks = chunks.selectExpr(
        "conv_id", "first_seq", "first", "last", "n_numbers", *pattern_exprs
    )
    # Only a chunk that starts on a chunk or partition boundary can start mid-conversation.
    at_a_cut = F.expr(f"first_seq % {turns_per_chunk} = 0 OR first_seq % {2**33} = 0")
    args_struct = F.struct("initials", "faults", at_a_cut.alias("at_a_cut"))
    return chunks.withColumn(
        "passages",
        _apply_per_distinct(args_struct, _find_repair_paths, _REPAIR_PATHS_SCHEMA),
    )


def _find_repair_paths(initials: str, faults: str, at_a_cut: bool) -> list[RepairPath]:
    entry_states = (
        audit_trails.ALLOWED_NEXT_ROLES if at_a_cut else [audit_trails.START_STATE]
    )
    return [
        path
        for state in entry_states
        for path in audit_trails.passages(initials, faults, state)
    ]


def _legs(runs: list[list[dict]]) -> list[tuple]:
    """Select a conversation's best path and return one ``_PATH_SEGMENTS_SCHEMA`` entry per chunk."""
    candidates = [[RepairPath(**path) for path in chunk] for chunk in runs]
    choices = audit_trails.select_best_paths(candidates)
    selected = [
        paths[choice] for paths, choice in zip(candidates, choices, strict=True)
    ]
    endings = [""] * (len(selected) - 1) + [audit_trails.FINAL_EDITS[selected[-1].exit]]
    *starts, end = accumulate((path.n_turns for path in selected), initial=0)
    return list(
        zip(choices, starts, [end + len(endings[-1])] * len(runs), endings, strict=True)
    )


def _compose_chunk_paths(runs: list[list[dict]]) -> list[tuple]:
    """Compose the candidate paths of consecutive chunks into ``_COMPOSED_PATHS_SCHEMA`` entries."""
    candidates = [[RepairPath(**path) for path in chunk] for chunk in runs]
    results = []
    for composed, choices in audit_trails.compose_paths(candidates):
        n_turns = [
            paths[choice].n_turns
            for paths, choice in zip(candidates, choices, strict=True)
        ]
        starts = list(accumulate(n_turns[:-1], initial=0))
        results.append(
            (
                composed.entry,
                composed.exit,
                composed.cost,
                composed.n_turns,
                choices,
                starts,
            )
        )
    return results


def _apply_per_distinct(
    args_struct: Column, func: Callable, return_type: str
) -> Column:
    """Apply ``func`` to a struct's fields, calling it once per distinct struct in each batch.

    Most conversations are short and share one of a few role and fault patterns.
    """
    arrow_type = arrow_schema(f"result {return_type}").types[0]

    @F.arrow_udf(return_type)
    def apply(json_args: pa.Array) -> pa.Array:
        json_args = json_args.dictionary_encode()
        results = [
            func(**json.loads(fields)) for fields in json_args.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(json_args.indices)

    return apply(F.to_json(args_struct))


def _select_path_segments(runs: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Return each chunk's ``first_seq`` with the fields of its segment of the best repair path.

    While any conversation has more than ``CHAIN_RUNS`` chunks, groups of up to that many are
    recursively merged into parent chunks. The path selected for a parent determines the paths of
    its children.
    """
    costs = F.transform(
        "passages", lambda path: path.dropFields("audit", "choices", "starts")
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("first_seq", costs.alias("passages")))
    )
    args_struct = F.expr("struct(runs.passages AS runs)")
    if runs.groupBy("conv_id").count().filter(F.col("count") > CHAIN_RUNS).isEmpty():
        return (
            runs.groupBy("conv_id")
            .agg(sorted_chunks.alias("runs"))
            .select(
                "runs.first_seq",
                _apply_per_distinct(args_struct, _legs, _PATH_SEGMENTS_SCHEMA).alias(
                    "legs"
                ),
            )
            .selectExpr("inline_outer(arrays_zip(first_seq, legs)) AS (first_seq, leg)")
            .select("first_seq", "leg.*")
        )
    turns_per_parent = turns_per_chunk * CHAIN_RUNS
    parents = runs.groupBy(
        "conv_id", F.expr(f"first_seq div {turns_per_parent} AS stretch")
    )
    parents = parents.agg(
        F.min("first_seq").alias("first_seq"), sorted_chunks.alias("runs")
    )
    parents = parents.withColumn(
        "passages",
        _apply_per_distinct(args_struct, _compose_chunk_paths, _COMPOSED_PATHS_SCHEMA),
    )
    parents = materialize_to_parquet(parents, "turn-chains")
    return (
        parents.join(_select_path_segments(parents, turns_per_parent), "first_seq")
        .selectExpr(
            "runs.first_seq AS run_seqs",
            "passages[choice].choices AS choices",
            "transform(passages[choice].starts, offset -> start + offset) AS starts",
            "array_append(array_repeat('', size(runs) - 1), ending) AS endings",
            "total",
        )
        .selectExpr("inline(arrays_zip(run_seqs, choices, starts, endings))", "total")
        .toDF("first_seq", "choice", "start", "ending", "total")
    )


def _attach_best_paths(runs: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add each chunk's optimal edits, their cost and its ``start`` offset within ``total`` turns."""
    insertion_cost = f"{audit_trails.EDIT_COSTS['I']} * length(ending)"
    return (
        runs.join(_select_path_segments(runs, turns_per_chunk), "first_seq")
        .withColumn("audit", F.expr("concat(passages[choice].audit, ending)"))
        .withColumn("cost", F.expr(f"passages[choice].cost + {insertion_cost}"))
        .drop("passages", "choice", "ending")
    )


def _explode_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-delete edit, with its output ``position`` and source ``seq``."""
    for batch in batches:
        audits, lengths = utf8_bytes(batch["audit"])
        edits = np.frombuffer(audits, np.int8)
        chunk_idx = np.arange(len(batch)).repeat(lengths)
        steps = batch.select(["conv_id", "total"]).take(chunk_idx)
        for name, base_col, skipped_edit in ("position", "start", "D"), (
            "seq",
            "first_seq",
            "I",
        ):
            offsets = counts_to_offsets(edits != ord(skipped_edit))
            local_offsets = (
                offsets[:-1] - offsets[counts_to_offsets(lengths)[chunk_idx]]
            )
            steps = steps.append_column(
                name, pa.array(batch[base_col].to_numpy()[chunk_idx] + local_offsets)
            )
        yield steps.append_column("edit", pa.array(edits)).filter(edits != ord("D"))
