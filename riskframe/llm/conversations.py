"""Conversation repair: make turns alternate between user and assistant by the cheapest edits.

Faults are found and edits applied by built-in functions. Only a letter for each turn goes to Python
to be aligned (see ``turn_alignment``), and an ordinary conversation is shuffled once.

A conversation of more than ``PART_TURNS`` turns is never gathered. It is cut into parts, each of
which is aligned between every two states. A tree of bounded fan-in chains those crossings upwards
and hands the chosen states back down, which gives exactly the repair of the whole.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskframe.llm import turn_alignment
from riskframe.llm.frames import (
    MAX_BROADCAST_KEYS,
    salted_join,
    text_digest,
    sanitize_text,
    with_row_ids,
)
from riskframe.llm.turn_alignment import DOOMED, END, OTHER, START, Aligner, Transition
from riskframe.operators.ids import with_group_index
from riskframe.session import materialize, get_parallelism

# The most turns, and the most parts, that are ever brought together in one row.
PART_TURNS = 1_024

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_PART = ["conversation", "part"]
_CROSSINGS = pa.list_(
    pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.int64()})
)
_EDITED_TURNS = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_REPAIR = pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": _EDITED_TURNS})


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Diagnose and repair conversations given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    A turn has the first fault that applies: ``blank`` (only white space), ``duplicate`` (its role
    and text came earlier) or ``truncated`` (it does not end in ``.``, ``!`` or ``?``). The first
    two must be deleted. Any turn can be kept, deleted or given the role user or assistant, and
    empty turns of those roles can be inserted. Roles are known by their first letter.

    Returns a row for each ``conv_id``: the number of turns with each fault, the ``gaps`` in its
    turn numbers (null if no long can hold them), its ``illegal`` pairs of neighbouring roles, the
    ``cost`` and ``audit`` of the edits, and the repaired ``turns`` with their former numbers. A
    conversation of more than ``part_turns`` turns has ``is_whole`` false and a row for each
    ``part``, from 0; their counts add up, and their audits and turns follow one another.

    Turns are ordered by number, nulls first, and then by role and text, so a repeated row is a
    duplicate. A null role or text is empty, and the rows with a null id form one conversation.
    Texts of any length are kept whole, other columns are ignored, and no rows give no rows.
    """
    if part_turns < 2:
        raise ValueError("a part must be able to hold two turns")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    long_ones = materialize(
        rows.groupBy("conversation").count().where(F.col("count") > part_turns)
    )
    n_long = long_ones.count()
    if not n_long:
        return _repair_parts(_build_single_parts(rows))
    long_ones = F.broadcast(long_ones) if n_long <= MAX_BROADCAST_KEYS else long_ones
    whole = _build_single_parts(rows.join(long_ones, "conversation", "left_anti"))
    split = _split_into_parts(
        rows.join(long_ones, "conversation", "left_semi"), part_turns
    )
    return _repair_parts(whole).union(_repair_parts(split))


def _build_single_parts(rows: DataFrame) -> DataFrame:
    copies = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    gathered = rows.repartition("conversation")
    marked = gathered.withColumn("is_repeat", F.row_number().over(copies) > 1)
    alone = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "before": F.lit(START),
        "after": F.lit(END),
        "previous": F.lit(None).cast("struct<turn: bigint, role: string>"),
    }
    return _collect_turns(marked, "conversation").withColumns(alone)


def _split_into_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Each part's turns, the states ``before`` and ``after`` it, and the ``previous`` turn."""
    order = ["turn", "role", "text", "row_id"]
    placed = with_group_index(
        with_row_ids(rows), "conversation", order, "position", size="n_turns"
    )
    wording = F.struct("conversation", "role", text_digest()).alias("wording")
    placed = placed.select("*", wording, F.expr(f"position DIV {part_turns} AS part"))
    totals = F.min("position").alias("first"), F.count("*").alias("n")
    marked = salted_join(
        placed,
        placed.groupBy("wording").agg(*totals),
        ["wording"],
        "row_id",
        counted="n",
    )
    marked = marked.withColumn("is_repeat", F.col("position") > F.col("first"))
    spread = marked.repartition(get_parallelism(rows.sparkSession), *_PART)
    parts = materialize(_collect_turns(spread, *_PART, "n_turns"))

    is_last = (F.col("part") + 1) * part_turns >= F.col("n_turns")
    crossings = _apply_aligner_udf(
        Aligner.crossings, _CROSSINGS, _turn_pattern(), is_last
    )
    states = _compute_boundary_states(
        parts.select(*_PART, crossings.alias("crossings")), part_turns
    )
    last_turn = (
        F.element_at("turns", -1)
        .dropFields("text", "is_repeat", "fault")
        .alias("previous")
    )
    handed_on = parts.select("conversation", F.expr("part + 1 AS part"), last_turn)
    beside = materialize(states.join(handed_on, _PART, "left"))
    return parts.join(beside, _PART).withColumn("is_whole", F.lit(False))


def _compute_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """From the ``crossings`` of all parts, the states ``before`` and ``after`` each of them."""
    in_order = F.sort_array(F.collect_list(F.struct("part", "crossings")))["crossings"]
    nodes = parts.groupBy("conversation", F.expr(f"part DIV {fan_in}")).agg(in_order)
    nodes = materialize(nodes.toDF(*_PART, "children"))
    if nodes.where("part > 0").isEmpty():
        nodes = nodes.withColumns({"before": F.lit(START), "after": F.lit(END)})
    else:
        chained = _apply_aligner_udf(
            _merge_child_crossings, _CROSSINGS, "children"
        ).alias("crossings")
        nodes = nodes.join(
            _compute_boundary_states(nodes.select(*_PART, chained), fan_in), _PART
        )
    states = _apply_aligner_udf(
        _resolve_child_states, pa.string(), "children", "before", "after"
    )
    children = nodes.withColumn("states", states).selectExpr(
        *_PART, "states", "explode(sequence(0, size(children) - 1)) AS child"
    )
    return children.selectExpr(
        "conversation",
        f"part * {fan_in} + child AS part",
        "substr(states, child + 1, 1) AS before",
        "substr(states, child + 2, 1) AS after",
    )


def _collect_turns(marked: DataFrame, *keys: str) -> DataFrame:
    """The ``turns`` under each key, in order and each with its ``fault``."""
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"\S"), "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?]\s*+\z"), "truncated")
    )
    turn = F.struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
    return marked.groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _turn_pattern() -> Column:
    def letter(turn: Column) -> Column:
        initial = F.left(turn["role"], F.lit(1))
        role = F.when(initial.isin(*"sua"), initial).otherwise(OTHER)
        sound_or_cut = F.when(turn["fault"].isNull(), role)
        return sound_or_cut.when(turn["fault"] == "truncated", F.upper(role)).otherwise(
            DOOMED
        )

    return F.array_join(F.transform("turns", letter), "")


def _repair_parts(parts: DataFrame) -> DataFrame:
    repair = _apply_aligner_udf(
        _repair_pattern, _REPAIR, _turn_pattern(), "before", "after"
    )
    numbers = F.expr(
        "array_distinct(array_compact(array_append(turns.turn, previous.turn)))"
    )
    span = "CAST(array_max(numbers) AS decimal(20)) - array_min(numbers) + 1"
    initials = "left(IF(i = 0, previous.role, turns[i - 1].role), 1) || left(t.role, 1)"
    edited = (
        "struct(get(turns, t.place).turn AS turn,"
        " coalesce(t.role, get(turns, t.place).role) AS role,"
        " coalesce(get(turns, t.place).text, '') AS text)"
    )
    return parts.withColumns({"repair": repair, "numbers": numbers}).selectExpr(
        *("conversation.conv_id", "part", "is_whole"),
        f"try_cast(coalesce({span} - size(numbers), 0) AS bigint) AS gaps",
        *(
            f"BIGINT(size(filter(turns.fault, f -> f = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"BIGINT(size(filter(turns, (t, i) -> {initials} NOT IN ('su', 'ua', 'au')))) AS illegal",
        *(
            "repair.cost",
            "repair.audit",
            f"transform(repair.turns, t -> {edited}) AS turns",
        ),
    )


def _apply_aligner_udf(
    function: Callable, result: pa.DataType, *arguments: Column | str
) -> Column:
    """``function`` of a task's aligner and of each row's ``arguments``."""

    @F.arrow_udf(from_arrow_type(result))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner()
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()))
            yield pa.array([function(aligner, *row) for row in rows], result)

    return apply(F.struct(*arguments))


def _repair_pattern(aligner: Aligner, pattern: str, before: str, after: str) -> tuple:
    cost, audit = aligner.align(pattern, before, after)
    return cost, audit, turn_alignment.apply_edits(pattern, audit, before)


def _merge_child_crossings(_: Aligner, children: list[list[dict]]) -> list[Transition]:
    return turn_alignment.compose_transitions(_parse_crossings(children))


def _resolve_child_states(
    _: Aligner, children: list[list[dict]], before: str, after: str
) -> str:
    return turn_alignment.find_boundary_states(
        _parse_crossings(children), before, after
    )


def _parse_crossings(children: list[list[dict]]) -> Iterator[list[Transition]]:
    return ([Transition(**crossing) for crossing in child] for child in children)
