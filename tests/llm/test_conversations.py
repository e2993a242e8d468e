"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
from collections import defaultdict
from dataclasses import asdict

import pytest

from halfstar.llm import stitching
from halfstar.llm.conversations import plan_repairs, build_repair_report, repaired_turns
from halfstar.llm.jobs import repaired_conversations
from halfstar.llm.viterbi import START, EditCosts, Lattice
from tests.llm.dialogues import repair_conversation
from tests.llm.support import read
from tests.support import get_query_plan, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_SHA256 = hashlib.sha256().hexdigest()
CHEAP_INSERTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def reference_repairs(
    records: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[dict, dict]:
    conversations = defaultdict(list)
    for conv_id, *row in records:
        conversations[conv_id].append(row)
    repairs = {
        conv_id: repair_conversation(conv_rows, **asdict(costs))
        for conv_id, conv_rows in conversations.items()
    }
    turns = {
        (conv_id, i): turn
        for conv_id, (_, conv_turns) in repairs.items()
        for i, turn in enumerate(conv_turns)
    }
    return {conv_id: report for conv_id, (report, _) in repairs.items()}, turns


def collect_reports(plan) -> dict:
    return {
        conv_id: tuple(values)
        for conv_id, *values in build_repair_report(plan).collect()
    }


def generate_malformed_conversations(seed: int) -> list[tuple]:
    rng, records = random.Random(seed), []
    for conv_id in [None, *range(120)]:
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9, 30])):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 8
                + [*ROLES.values(), "agent", "User", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 8
                + ["Again?"] * 2
                + [f"cut {turn}", "So!\v\n", "", " \t", None]
            )
            records.append(
                (conv_id, rng.choice([turn] * 12 + [turn + 3, -turn, None]), role, text)
            )
    records += rng.sample(records, 30)
    rng.shuffle(records)
    return records


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), CHEAP_INSERTS, EditCosts(rerole=0, delete=1, insert=1, truncated=1)],
)
def test_short_chunks_get_min_cost_edits_with_ties_broken_by_audit(costs):
    lattice = Lattice(costs)
    for symbols in itertools.chain.from_iterable(
        itertools.product("suaoU-", repeat=n) for n in range(5)
    ):
        texts = (
            "" if symbol == "-" else f"{i}{'.' * symbol.islower()}"
            for i, symbol in enumerate(symbols)
        )
        conv_rows = [
            (i, ROLES.get(symbols[i].lower(), "user"), text)
            for i, text in enumerate(texts)
        ]
        script = lattice.trace("".join(symbols), None, START)
        assert (script.cost, script.audit) == repair_conversation(
            conv_rows, **asdict(costs)
        )[0][-3:-1], symbols


def test_report_matches_hand_computed_example(frame):
    turns = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Good day."),
        (7, 5, "user", "And now"),
        (7, 6, "assistant", "\n"),
    ]
    digest = hashlib.sha256(
        b"system:Be brief.\nuser:Hello?\nassistant:Good day."
    ).hexdigest()
    assert collect_reports(plan_repairs(frame(TURNS_SCHEMA, turns))) == {
        7: (2, 1, 1, 1, 3, 7, "KKDRDD", digest)
    }


@pytest.mark.parametrize(
    ("chunk_rows", "costs"), [(256, EditCosts()), (4, EditCosts()), (3, CHEAP_INSERTS)]
)
def test_repairs_match_reference_for_any_chunk_size(frame, chunk_rows, costs):
    records = generate_malformed_conversations(chunk_rows)
    plan = plan_repairs(frame(TURNS_SCHEMA, records), costs, chunk_rows=chunk_rows)
    expected_reports, expected_turns = reference_repairs(records, costs)
    assert collect_reports(plan) == expected_reports
    assert {
        row[:2]: row[2:] for row in repaired_turns(plan).collect()
    } == expected_turns


def test_skewed_non_converging_conversation_uses_bounded_passes(
    frame, no_broadcasts, monkeypatch
):
    duplicate_turns = [(1, 150, "assistant", "Once more.")] * 200
    user_only_turns = [(1, turn, "user", f"Thought {turn}.") for turn in range(301)]
    records = [*generate_malformed_conversations(0), *user_only_turns, *duplicate_turns]
    passes = []
    original_measure = stitching.measure
    monkeypatch.setattr(
        stitching,
        "measure",
        lambda *args, **kwargs: passes.append(1) or original_measure(*args, **kwargs),
    )
    monkeypatch.setattr(stitching, "MATRICES_PER_TASK", 12)
    plan = plan_repairs(frame(TURNS_SCHEMA, records), chunk_rows=8)
    assert collect_reports(plan) == reference_repairs(records)[0]
    assert (
        stitching.MAX_FIX_UP_ROUNDS + 1 < len(passes) <= stitching.MAX_FIX_UP_ROUNDS + 3
    )
    assert plan.selectExpr("max(size(rows))").first()[0] == 8


def test_fix_up_stops_early_when_cost_vectors_converge():
    lattice = Lattice(EditCosts())
    initial_guess = (0.0, 0.0, 0.0, 0.0)
    assert lattice.fix_up(
        "ua" * 20, initial_guess, "not run again", lattice.end
    ) == tuple("not run again")
    assert (
        lattice.fix_up("-" * 40, initial_guess, initial_guess, lattice.end)
        == lattice.end
    )


def test_handles_long_texts_extreme_turn_numbers_and_column_name_collisions(frame):
    long_text = "word " * 400_000 + "end."
    records = [
        ("b", 0, "user", long_text),
        ("b", 1, "user", long_text),
        ("b", 2**62, "assistant", long_text + "!"),
    ]
    records += [("c", -(2**63), None, None), ("c", 2**63 - 1, None, None)]
    turns = frame("chat string, at long, who string, said string", records)
    turns = turns.selectExpr(
        "*", "0 AS conv_id", "1 AS text", "2 AS rows", "3 AS position"
    )
    actual = collect_reports(
        plan_repairs(turns, id_column="chat", turn="at", role="who", text="said")
    )
    assert actual == {
        "b": reference_repairs(records)[0]["b"],
        "c": (None, 2, 0, 0, 1, 4, "DD", EMPTY_SHA256),
    }


def test_handles_empty_conversations(frame):
    plan = plan_repairs(frame(TURNS_SCHEMA, []))
    assert rows(build_repair_report(plan)) == rows(repaired_turns(plan)) == []
    assert rows(build_repair_report(plan, frame("id long", [(4,), (4,)]))) == [
        (4, 0, 0, 0, 0, 0, 0, "", EMPTY_SHA256)
    ]


def test_short_conversations_are_shuffled_once(frame):
    physical_plan = get_query_plan(
        build_repair_report(
            plan_repairs(frame(TURNS_SCHEMA, generate_malformed_conversations(1)))
        )
    ).partition("== Physical Plan ==")[2]
    assert physical_plan.count("Exchange hashpartitioning") == 1


def test_rejects_invalid_settings(frame):
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="at least one row"):
        plan_repairs(frame(TURNS_SCHEMA, []), chunk_rows=0)


def test_repair_job_matches_reference_on_generated_corpus(spark, corpus):
    expected = reference_repairs(
        list(read(corpus, "conversations").itertuples(index=False))
    )[1]
    assert {
        row[:2]: row[2:] for row in repaired_conversations(spark, corpus).collect()
    } == expected
