"""Detect structural faults in chat transcripts and repair them with minimum-cost edits.

Turns are reduced to digests and flags, and each conversation to a signature of one character per turn. Only
distinct signatures are passed to ``repair_automaton``, range-partitioned by reversed signature to co-locate those
with a common suffix. Texts are shuffled once, one row per turn, to join them with their edits; they are never
collected per conversation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    repeat,
    reverse,
    rpad,
    sort_array,
    struct,
    substring,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from fairlot.llm.columns import ascii_trim, short_digest
from fairlot.llm.repair_automaton import (
    DELETE,
    INSERT,
    UNUSABLE,
    EditCosts,
    Step,
    SuffixAutomaton,
)
from fairlot.operators.frames import combine_summaries
from fairlot.operators.keys import Lookup, join_lookup
from fairlot.operators.ordering import with_running_sums
from fairlot.schemas import INT, LONG, TEXT, make_schema
from fairlot.workspace import materialize

REPORT_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
# Signatures of long conversations are built in chunks of this many turns, then concatenated.
TURNS_PER_CHUNK = 1 << 16

_CONTENT_KEY = ["conv_id", "content"]
_PLAN_SCHEMA = make_schema(
    signature=TEXT,
    cost=LONG,
    audit=TEXT,
    repaired=ArrayType(make_schema(source=INT, edit=TEXT, new_role=TEXT)),
)


class RepairResult(NamedTuple):
    """Repair output: ``report`` has one row per conversation, and ``turns`` one row per turn after repair."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles are matched on their first letter. A turn is
    flagged with the first fault that applies: ``blank`` if it has only whitespace, ``duplicate`` if its role and
    text appeared earlier, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns
    are always deleted.

    The report counts these faults, ``gaps`` in the turn numbers and ``illegal`` role transitions. It also gives the
    ``cost`` and ``audit`` string of the minimum-cost repair, with one letter per edit: Keep, Rerole, Delete or
    Insert. Ties go to the lexicographically smallest audit string. Repaired turns are numbered from 0 and have
    ``conv_id``, ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``. Inserted turns have empty text.

    Null roles and texts are treated as empty, null turns sort first, and a null ``conv_id`` is a regular id. Rows
    with the same turn number are ordered by role and text; repeated rows count as duplicates. Texts of any length
    are read in full, and a conversation may have millions of turns. Other columns are ignored. Empty input produces
    empty output.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    normalized = turns.select(
        "conv_id", col("turn").cast("long"), role.alias("role"), text.alias("text")
    )
    normalized = normalized.withColumn(
        "content", short_digest(concat_ws(":", length("role"), "role", "text"))
    )
    indexed_turns = materialize(
        _with_turn_position(_deduplicate_and_flag_faults(normalized), normalized)
    )
    conversations = materialize(
        combine_summaries(
            ["conv_id"], _build_signatures(indexed_turns), _count_faults(indexed_turns)
        )
    )
    plans = join_lookup(
        conversations,
        _plan_repairs(conversations.select("signature").distinct(), costs),
        ["signature"],
    )
    return RepairResult(
        plans.select("conv_id", *REPORT_METRICS, "audit"),
        _apply_repairs(normalized, indexed_turns, plans),
    )


def _deduplicate_and_flag_faults(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and drop their text, adding the number of ``copies`` and the first copy's ``fault``."""
    body = col("body")
    is_complete = body.endswith(".") | body.endswith("!") | body.endswith("?")
    text_fault = when(body == "", "blank").when(~is_complete, "truncated")
    grouped = turns.withColumn("body", ascii_trim("text")).groupBy(
        *_CONTENT_KEY, "turn", "role", text_fault.alias("flaw")
    )
    distinct_turns = materialize(grouped.agg(count("*").alias("copies")))
    # Wrap the turn in a struct so that min() treats null as the lowest value instead of skipping it.
    turn = struct("turn")
    duplicates = (
        distinct_turns.groupBy(_CONTENT_KEY)
        .agg(F.min(turn).alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    fault = (
        when(col("flaw") == "blank", "blank")
        .when(turn > col("first"), "duplicate")
        .otherwise(col("flaw"))
    )
    joined = join_lookup(distinct_turns, duplicates.drop("n"), _CONTENT_KEY)
    return joined.select(*_CONTENT_KEY, "turn", "role", "copies", fault.alias("fault"))


def _with_turn_position(distinct_turns: DataFrame, turns: DataFrame) -> DataFrame:
    """Add ``place``, the global position of each turn's first copy. Texts are joined only to break ordering ties."""
    sort_cols = ["conv_id", "turn", "role"]
    ties = Lookup.measured(
        distinct_turns.groupBy(sort_cols).agg(count("*").alias("n")).where("n > 1")
    )
    if not ties.entries.isEmpty():
        texts = (
            ties.attach(turns, sort_cols)
            .where("n > 1")
            .select(*_CONTENT_KEY, "turn", "text")
            .distinct()
        )
        distinct_turns = join_lookup(distinct_turns, texts, [*_CONTENT_KEY, "turn"])
        sort_cols = [*sort_cols, "text"]
    running_counts = with_running_sums(
        distinct_turns, [], sort_cols, {"reached": "copies"}
    )
    return running_counts.withColumn("place", expr("reached - copies")).drop(
        "reached", "text"
    )


def _build_signatures(indexed_turns: DataFrame) -> DataFrame:
    """Return each conversation's start position (``place``), ``signature`` and ``illegal`` role transition count."""
    first_letter = substring("role", 1, 1)
    role_code = when(first_letter.isin("s", "u", "a"), first_letter).otherwise("o")
    fault = col("fault")
    copies = col("copies").cast("int")
    symbol = (
        when(fault.isNull(), role_code)
        .when(fault == "truncated", upper(role_code))
        .otherwise(UNUSABLE)
    )
    string_cols = {
        "signature": rpad(symbol, copies, UNUSABLE),
        "initials": repeat(role_code, copies),
    }

    def concat_in_order(df: DataFrame, *group_cols: Column) -> DataFrame:
        sorted_parts = sort_array(collect_list(struct("place", *string_cols)))
        concatenated = (
            array_join(sorted_parts[name], "").alias(name) for name in string_cols
        )
        return df.groupBy("conv_id", *group_cols).agg(
            F.min("place").alias("place"), *concatenated
        )

    conversations = concat_in_order(
        concat_in_order(
            indexed_turns.withColumns(string_cols), expr(f"place div {TURNS_PER_CHUNK}")
        )
    )
    n_illegal = regexp_count("initials", lit("(?!su|ua|au).(?=.)")).cast("long")
    return conversations.select(
        "conv_id", "place", "signature", n_illegal.alias("illegal")
    )


def _count_faults(indexed_turns: DataFrame) -> DataFrame:
    # Use decimal because the range of turn numbers can overflow a long.
    gaps = "try_cast(coalesce(CAST(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn), 0) AS long)"
    return indexed_turns.groupBy("conv_id").agg(
        expr(f"{gaps} AS gaps"),
        expr("sum(if(fault = 'blank', copies, 0)) AS blank"),
        expr(
            "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies ELSE copies - 1 END) AS duplicate"
        ),
        expr("count_if(fault = 'truncated') AS truncated"),
    )


def _build_plan_row(signature: str, first_step: Step) -> dict:
    """Convert a repair to a ``_PLAN_SCHEMA`` row, where each turn's ``source`` is its position before the repair."""
    steps = list(first_step.onwards())
    repaired = []
    position = 0
    for step in steps:
        if step.edit != DELETE:
            repaired.append(
                (None if step.edit == INSERT else position, step.edit, step.role)
            )
        position += step.edit != INSERT
    audit = "".join(step.edit for step in steps)
    return {
        "signature": signature,
        "cost": first_step.cost,
        "audit": audit,
        "repaired": repaired,
    }


def _plan_repairs(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    schema = to_arrow_schema(_PLAN_SCHEMA)

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in batches:
            plans = [
                _build_plan_row(signature, automaton.repair(signature))
                for signature in batch["signature"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(plans, schema)

    suffix_key = reverse("signature")
    return (
        signatures.repartitionByRange(suffix_key)
        .sortWithinPartitions(suffix_key)
        .mapInArrow(plan_batches, _PLAN_SCHEMA)
    )


def _apply_repairs(
    turns: DataFrame, indexed_turns: DataFrame, plans: DataFrame
) -> DataFrame:
    edits = plans.select(
        "conv_id", "place", posexplode("repaired").alias("turn", "step")
    )
    edits = edits.select(
        "conv_id",
        col("turn").cast("long"),
        expr("place + step.source AS place"),
        "step.*",
    )
    source_key = struct(*_CONTENT_KEY, "turn").alias("origin")
    texts = turns.select(source_key, "role", "text").dropDuplicates(["origin"])
    retained = edits.join(indexed_turns.select("place", source_key), "place").join(
        texts, "origin"
    )
    retained = retained.withColumns(
        {"role": coalesce("new_role", "role"), "source_turn": col("origin.turn")}
    )
    retained = retained.select("conv_id", "turn", "role", "text", "edit", "source_turn")
    return retained.union(
        edits.where("place IS NULL").selectExpr(
            "conv_id", "turn", "new_role", "''", "edit", "NULL"
        )
    )
