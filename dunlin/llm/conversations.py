"""Detect defects in chat transcripts and repair them to an optional system turn followed by complete exchanges.

Spark sorts the turns, flags defects and splits each conversation into segments of bounded length. The Python UDF
receives only a segment's signature (two characters per turn, no text) and returns minimum-cost edits (`role_repair`).

Almost all conversations fit in one segment. Longer ones are distributed across the cluster by segment: each segment is
repaired for every possible exit state of the previous one, and the candidates are combined by a tree reduction with
bounded fan-in. The result is identical to a single pass over the full conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.labels import first_match
from dunlin.functions.numbers import WIDE_INTEGER, sum_columns
from dunlin.llm import role_repair
from dunlin.llm.documents import save
from dunlin.llm.role_repair import (
    ASSIGNABLE_ROLES,
    CUT_OFF,
    DELETE,
    INSERT,
    NO_ROLE,
    REROLE,
    SOUND,
    UNUSABLE,
    EditCosts,
)
from dunlin.llm.words import WHITESPACE_CHARS
from dunlin.operators.groups import GroupedRows
from dunlin.operators.joins import lookup_join

DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
SENTENCE_ENDS = [".", "!", "?"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]

_COUNT_COLUMNS = [*DEFECT_TYPES, "illegal"]
_TRANSITION_SCHEMA = "entry int, exit int, cost long"


@dataclass(frozen=True)
class RepairedConversations:
    """Repair results for a DataFrame of `conv_id`, `turn`, `role` and `text`.

    Rows in a conversation are ordered by turn (nulls first), role and text. A null role or text is replaced with a
    single space, and rows with a null `conv_id` are dropped. Roles are identified by their first character. Each row
    is assigned at most one defect, the first that matches:

    - `blank`: the text is only whitespace. The row is deleted.
    - `duplicate`: an earlier row has the same role and text, including exact duplicate rows. The row is deleted.
    - `truncated`: the text lacks sentence-ending punctuation. The row may be kept with a cost penalty.

    Ties in cost go to the repair whose audit string sorts first. Empty input produces no rows.
    """

    segments: DataFrame

    @classmethod
    def of(
        cls, turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 256
    ) -> RepairedConversations:
        """Repair all conversations. `segment_turns` limits the rows per segment and does not affect the result."""
        if segment_turns < 2:
            raise ValueError("a segment must hold at least two turns")
        segments = save(
            _split_into_segments(_order_turns(turns), segment_turns).withColumn(
                "ways", _compute_repair_candidates(costs)
            )
        )
        return cls(
            _with_best_repair(segments, segment_turns).selectExpr(
                "* EXCEPT (ways, pick)", "ways[pick] AS way"
            )
        )

    def edits(self) -> DataFrame:
        """Return one row per edit, with `segment` and `step` as sort keys.

        Each row has the `action`, the resulting `role` and `text`, and the source row's `turn`, `original_role` and
        `fault`. The last three are null for insertions.
        """
        edits = self.segments.select(
            "conv_id", F.col("part").alias("segment"), _apply_edits().alias("edits")
        )
        return edits.select(
            "conv_id", "segment", F.posexplode_outer("edits").alias("step", "edit")
        ).select("conv_id", "segment", "step", "edit.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations as `conv_id`, 0-based `turn`, `role` and `text`."""
        retained_turns = GroupedRows.of(
            self.edits().filter(F.col("action") != DELETE), ["conv_id"]
        )
        numbered = retained_turns.numbered("place", ["segment", "step"]).rows
        return numbered.selectExpr("conv_id", "place - 1 AS turn", "role", "text")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, plus a zero-filled row for each `conv_id` in `expected` with no turns.

        Counts missing turn numbers (`gaps`, null on 64-bit overflow), rows with each defect, and `illegal` role
        transitions. Also includes the repair's `cost` and `audit`, and `repaired_sha256`, the digest of the repaired
        `role:text` lines.
        """
        segments = self.segments.select(
            "*", "way.cost", "way.audit", _format_transcript()
        )
        metrics = segments.groupBy("conv_id").agg(
            F.sum("gaps").try_cast("long").alias("gaps"),
            *sum_columns(*_COUNT_COLUMNS, "cost"),
        )
        report = metrics.join(_compute_audits_and_digests(segments), "conv_id")
        if expected is None:
            return report
        defaults = dict.fromkeys(metrics.columns[1:], 0) | {
            "audit": "",
            "repaired_sha256": sha256().hexdigest(),
        }
        is_missing = F.isnull("audit")
        full_report = report.join(
            expected.select("conv_id").dropna().distinct(), "conv_id", "full"
        )
        return full_report.withColumns(
            {
                name: F.when(is_missing, defaults[name]).otherwise(F.col(name))
                for name in defaults
            }
        )


def _order_turns(turns: DataFrame) -> GroupedRows:
    """Add each row's 1-based `place`, the `previous` row, the `first_place` of its role and text, and `n_turns`."""
    filled_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), *filled_cols
    )
    sort_keys = ["turn", "role", "text"]
    dedup_keys = ["conv_id", "role", "text"]
    groups = (
        GroupedRows.of(normalized, ["conv_id"])
        .numbered("place", sort_keys)
        .with_aggregates({"n_turns": F.count("*")})
    )

    turn_and_role = F.struct("turn", "role")
    turn_window = Window.partitionBy("conv_id").orderBy(*sort_keys)
    non_skewed = groups.ordinary.withColumn(
        "previous", F.lag(turn_and_role).over(turn_window)
    )
    non_skewed = non_skewed.withColumn(
        "first_place", F.min("place").over(Window.partitionBy(*dedup_keys))
    )
    if (skewed := groups.crowded) is not None:
        lagged = skewed.select(
            "conv_id", F.expr("place + 1 AS place"), turn_and_role.alias("previous")
        )
        first_positions = skewed.groupBy(*dedup_keys).agg(
            F.min("place").alias("first_place")
        )
        skewed = lookup_join(
            skewed.join(lagged, ["conv_id", "place"], "left"),
            first_positions,
            dedup_keys,
            "inner",
        )
    return GroupedRows(groups.keys, non_skewed, skewed)


def _split_into_segments(conversations: GroupedRows, segment_turns: int) -> DataFrame:
    """Return one row per segment: its index `part`, the segment count `parts`, sorted `turns`, and defect counts."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE_CHARS)), F.lit(1))
    is_truncated = ~F.col("last").isin(SENTENCE_ENDS)
    defect = first_match(
        {BLANK: "last = ''", DUPLICATE: "place > first_place", TRUNCATED: is_truncated}
    )
    role_transition = F.expr("left(previous.role, 1) || left(role, 1)")

    def aggregate_segments(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("last", last_char).withColumn("fault", defect)
        keys = [
            F.expr(f"(place - 1) div {segment_turns} AS part"),
            F.expr(f"(n_turns - 1) div {segment_turns} + 1 AS parts"),
        ]
        return flagged.groupBy("conv_id", *keys).agg(
            F.sort_array(
                F.collect_list(F.struct("place", "turn", "role", "text", "fault"))
            ).alias("turns"),
            F.expr(
                f"sum(greatest(CAST(turn AS {WIDE_INTEGER}) - previous.turn - 1, 0)) AS gaps"
            ),
            *(F.count_if(F.col("fault") == name).alias(name) for name in DEFECT_TYPES),
            F.count_if(~role_transition.isin(VALID_ROLE_TRANSITIONS)).alias("illegal"),
        )

    return conversations.map(aggregate_segments).rows


def _compute_repair_candidates(costs: EditCosts) -> Column:
    """Run `role_repair.repairs` on each segment. Results are cached per batch, as most segments share a signature."""

    @F.arrow_udf(f"array<struct<{_TRANSITION_SCHEMA}, audit string, roles string>>")
    def repair(
        roles: pa.Array, conditions: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        get_candidates = cache(partial(role_repair.repairs, costs=costs))
        signatures = zip(
            *(column.to_pylist() for column in (roles, conditions, is_first, is_last))
        )
        return pa.array(
            [
                [candidate._asdict() for candidate in get_candidates(*signature)]
                for signature in signatures
            ]
        )

    condition = f"if(t.fault IS NULL, '{SOUND}', if(t.fault = '{TRUNCATED}', '{CUT_OFF}', '{UNUSABLE}'))"
    code_exprs = [f"rpad(t.role, 1, '{NO_ROLE}')", condition]
    signature_cols = (
        F.expr(f"array_join(transform(turns, t -> {code_expr}), '')")
        for code_expr in code_exprs
    )
    return repair(*signature_cols, F.expr("part = 0"), F.expr("part = parts - 1"))


def _with_best_repair(segments: DataFrame, fan_in: int) -> DataFrame:
    """Add `pick`, the index in each segment's `ways` of the candidate used by the conversation's optimal repair."""
    single_segment = segments.filter("parts = 1").withColumn("pick", F.lit(0))
    multi_segment = segments.filter("parts > 1")
    if multi_segment.isEmpty():
        return single_segment

    @F.arrow_udf(f"array<struct<{_TRANSITION_SCHEMA}, picks array<int>>>")
    def chain_candidates(groups: pa.Array) -> pa.Array:
        transitions = (
            [
                [tuple(candidate.values()) for candidate in candidates]
                for candidates in group
            ]
            for group in groups.to_pylist()
        )
        return pa.array(
            [
                [path._asdict() for path in role_repair.chain_repairs(group)]
                for group in transitions
            ]
        )

    transitions = multi_segment.selectExpr(
        "conv_id",
        f"part div {fan_in} AS part",
        f"(parts - 1) div {fan_in} + 1 AS parts",
        "struct(part, transform(ways, way -> struct(way.entry, way.exit, way.cost)) AS ways) AS member",
    )
    groups = transitions.groupBy("conv_id", "part", "parts").agg(
        F.expr("sort_array(collect_list(member)).ways AS ways")
    )
    resolved = _with_best_repair(
        save(groups.withColumn("ways", chain_candidates("ways"))), fan_in
    )
    selections = resolved.selectExpr(
        "conv_id", "part", "posexplode(ways[pick].picks) AS (member, own_pick)"
    )
    selections = selections.selectExpr(
        "conv_id", f"part * {fan_in} + member AS part", "own_pick AS pick"
    )
    return single_segment.unionByName(
        multi_segment.join(selections, ["conv_id", "part"])
    )


def _apply_edits() -> Column:
    """Apply a segment's audit string to its turns, producing an array of edit structs."""
    audit = F.col("way.audit")
    roles = F.col("way.roles")
    role_names = F.create_map(
        *(F.lit(text) for pair in ASSIGNABLE_ROLES.items() for text in pair)
    )

    def build_edit(step: Column) -> Column:
        action = F.substring(audit, step, 1)
        turns_consumed = F.length(F.replace(F.left(audit, step), F.lit(INSERT)))
        row = F.when(action != INSERT, F.get("turns", turns_consumed - 1))
        role = F.when(
            action.isin(REROLE, INSERT), role_names[F.substring(roles, step, 1)]
        ).otherwise(row["role"])
        return F.struct(
            action.alias("action"),
            role.alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            row["turn"].alias("turn"),
            row["role"].alias("original_role"),
            row["fault"].alias("fault"),
        )

    return F.transform(F.sequence(F.lit(1), F.length(audit)), build_edit)


def _format_transcript() -> Column:
    retained_turns = F.filter(_apply_edits(), lambda edit: edit["action"] != DELETE)
    lines = F.transform(
        retained_turns, lambda edit: F.concat_ws(":", edit["role"], edit["text"])
    )
    return F.array_join(lines, "\n").alias("transcript")


def _compute_audits_and_digests(segments: DataFrame) -> DataFrame:
    """Compute the full `audit` and `repaired_sha256` for each conversation.

    Partial SHA-256 digests cannot be merged, so a long conversation's segments are streamed through one task in order.
    The task holds only one batch at a time, plus the audit string (one character per turn).
    """
    single_segment = segments.filter("parts = 1").select(
        "conv_id", "audit", F.sha2("transcript", 256).alias("repaired_sha256")
    )

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conv_id, segment_rows in groupby(rows, key=lambda row: row[0]):
            digest, audits, separator = sha256(), [], ""
            for _, audit, transcript in segment_rows:
                audits.append(audit.as_py())
                if lines := transcript.as_py():
                    digest.update((separator + lines).encode())
                    separator = "\n"
            yield pa.record_batch(
                [pa.repeat(conv_id, 1), ["".join(audits)], [digest.hexdigest()]],
                output_cols,
            )

    output_cols = single_segment.columns
    multi_segment = segments.filter("parts > 1").select(
        "conv_id", "part", "audit", "transcript"
    )
    sorted_segments = (
        multi_segment.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return single_segment.union(
        sorted_segments.mapInArrow(hash_conversations, single_segment.schema)
    )
