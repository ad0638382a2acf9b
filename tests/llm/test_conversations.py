"""Test conversation repair against an exhaustive search over edits. All turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from riskframe.llm import conversations, queries, turn_alignment
from riskframe.operators import skew
from tests.llm.support import load_sample_table, with_conflicting_columns
from tests.support import as_dicts, index_by_key

WHITESPACE = " \t\n\v\f\r"
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def find_min_cost_edits(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Find the minimum-cost edits that give ``(role, text, fault)`` turns a valid role sequence.

    Uses uniform-cost search, expanding only the first path to each (turns consumed, last role) state.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, n_consumed, role_initials, lines = heapq.heappop(queue)
        if (n_consumed, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        visited.add((n_consumed, role_initials[-1:]))
        edits = [("I", 2, new_role, "") for new_role in ("user", "assistant")]
        for role, text, fault in turns[n_consumed : n_consumed + 1]:
            heapq.heappush(
                queue, (cost + 3, audit + "D", n_consumed + 1, role_initials, lines)
            )
            if fault in (None, "truncated"):
                edits += [
                    ("R", 2 + bool(fault), new_role, text)
                    for new_role in ("user", "assistant")
                ]
                edits += [("K", int(bool(fault)), role, text)]
        for edit, edit_cost, role, text in edits:
            next_state = (
                n_consumed + (edit != "I"),
                role_initials + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def reference_digest(rows: list[tuple]) -> dict:
    """Compute the expected repair metrics and hash from one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    turns, seen = [], set()
    for *_, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        faults = {"blank": not last_char, "duplicate": (role, text) in seen}
        faults["truncated"] = last_char not in ".!?"
        turns.append((role, text, next(filter(faults.get, faults), None)))
        seen.add((role, text))
    cost, audit, lines = find_min_cost_edits(turns)
    turn_numbers = {turn for is_numbered, turn, *_ in rows if is_numbered}
    transitions = [
        previous[0][:1] + current[0][:1]
        for previous, current in itertools.pairwise(turns)
    ]
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: sum(fault == name for *_, fault in turns)
            for name in conversations.FAULTS
        },
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def reference_digests(rows: list[tuple]) -> dict:
    turns_by_conversation = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conversation[conv_id].append(turn)
    return {
        conv_id: {"conv_id": conv_id, **reference_digest(turns)}
        for conv_id, turns in turns_by_conversation.items()
    }


def make_turns_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def generate_random_turns(seed: int, lengths: dict) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    endings = [".", "!", "?", ". \n", "", ". "]
    rows = []
    for conv_id, length in lengths.items():
        for _ in range(length):
            text = f"line {rng.randrange(2 * length)}{rng.choice(endings)}"
            turn = rng.choice([None, *range(-1, 2 * length)])
            text = rng.choice([text] * 12 + [None, "", " \x0b\n"])
            rows.append((conv_id, turn, rng.choice(roles), text))
    return rows


def find_edits_for_pattern(pattern: str) -> tuple[int, str]:
    faults = [
        "blank" if char == "x" else "truncated" if char.isupper() else None
        for char in pattern
    ]
    return find_min_cost_edits(list(zip(pattern.lower(), pattern, faults)))[:2]


def test_all_short_patterns_match_reference_cost_and_audit():
    two_turn_aligner = turn_alignment.Aligner(segment_turns=2)
    for length in range(5):
        for pattern in map("".join, itertools.product("suaoSUAOx", repeat=length)):
            assert turn_alignment.align_whole(pattern) == find_edits_for_pattern(
                pattern
            ), pattern
            assert two_turn_aligner.align(pattern) == find_edits_for_pattern(
                pattern
            ), pattern


@pytest.mark.parametrize("letters", ["suaoSUAOx", "uuuaUA", "OOOS", "uaxxxx"])
def test_segmented_alignment_matches_full_alignment(letters):
    rng = random.Random(letters)
    for length in range(5, 70, 4):
        pattern = "".join(rng.choices(letters, k=length))
        expected = find_edits_for_pattern(pattern)
        assert turn_alignment.align_whole(pattern) == expected
        assert all(
            turn_alignment.Aligner(n).align(pattern) == expected for n in (1, 3, 16)
        )


def test_repairs_example_conversation(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 2, "assistant", "Hello!"),
        (7, 3, "user", "What is"),
        (7, 3, "user", "What is"),
        (7, 4, "user", "It is a test."),
        (7, 6, "assistant", " "),
    ]
    (row,) = as_dicts(conversations.repair_conversations(make_turns_df(spark, rows)))
    assert [row[name] for name in conversations.COUNTS] == [2, 1, 1, 1, 3, 11]
    assert (row["audit"], row["is_whole"]) == ("KIKKDRD", True)
    assert [tuple(turn.values()) for turn in row["turns"]] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hello!"),
        (3, "user", "What is"),
        (4, "assistant", "It is a test."),
    ]


@pytest.mark.parametrize("part_turns", [conversations.PART_TURNS, 5])
def test_edge_case_conversations_match_reference_with_and_without_splitting(
    spark, monkeypatch, part_turns
):
    monkeypatch.setattr(skew, "THIN_SHARD_ROWS", 20)
    rows = generate_random_turns(
        1, {None: 12, -1: 300, **{n: 1 + n % 9 for n in range(120)}}
    )
    rows += [(500, 1, "user", "Again?")] * 150 + [(501, None, None, None)] * 7
    rows += [
        (502, 0, "user", "long " * 200_000),
        (502, 1, "assistant", "." + " " * 200_000),
    ]
    rows += [
        (row.pop("conv_id") + 1_000, *row.values())
        for row in load_sample_table("conversations")
    ]
    result = queries.repair_digests(make_turns_df(spark, rows), part_turns)
    assert index_by_key(result, "conv_id") == reference_digests(rows)


def test_splits_large_conversation_into_one_row_per_part(spark, monkeypatch):
    monkeypatch.setattr(conversations, "MAX_BROADCAST_KEYS", 0)
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"Turn {n}.")
        for n in range(20_000)
        if n != 1_024
    ]
    parts = as_dicts(
        conversations.repair_conversations(make_turns_df(spark, rows)).orderBy("part")
    )
    assert [part["part"] for part in parts] == list(range(20))
    assert "".join(part["audit"] for part in parts) == "K" * 1_024 + "I" + "K" * 18_975
    assert [
        sum(part[name] for part in parts) for name in ("gaps", "illegal", "cost")
    ] == [1, 1, 2]


def test_handles_empty_input_and_gap_count_overflow(spark):
    assert queries.repair_digests(make_turns_df(spark, [])).isEmpty()
    rows = [(1, -(1 << 63), "user", "First?"), (1, (1 << 63) - 1, "assistant", "Last.")]
    (row,) = as_dicts(queries.repair_digests(make_turns_df(spark, rows)))
    assert (row["gaps"], row["audit"]) == (None, "KK")
