"""Reference implementation of conversation repair that searches edit scripts and shares no code with the library."""

import hashlib
import itertools
import re
from collections import defaultdict

WHITE_SPACE = " \t\n\v\f\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def _find_turn_errors(rows: list[tuple]) -> list[str | None]:
    errors, seen = [], set()
    for _, role, text in rows:
        if not text.strip(WHITE_SPACE):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if text.strip(WHITE_SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def _extend_edit_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
    """Extend each script with each edit, then prune the candidates.

    Among scripts that end in the same role, only those with the minimum cost can be optimal. Keep one per audit length.
    """
    scripts_by_last_role = defaultdict(list)
    for (cost, audit, role_sequence, turns), (
        edit_cost,
        op_code,
        new_turns,
    ) in itertools.product(scripts, edits):
        role_sequence += "".join(role[:1] or "?" for role, _ in new_turns)
        if VALID_ROLE_PREFIX.fullmatch(role_sequence):
            scripts_by_last_role[role_sequence[-1:]].append(
                (cost + edit_cost, audit + op_code, role_sequence, turns + new_turns)
            )
    best_scripts = {}
    for last_role, candidates in scripts_by_last_role.items():
        candidates.sort(reverse=True)
        best_scripts |= {
            (last_role, len(script[1])): script
            for script in candidates
            if script[0] == candidates[-1][0]
        }
    return list(best_scripts.values())


def _find_min_cost_script(
    rows: list[tuple],
    errors: list,
    rerole: int,
    delete: int,
    insert: int,
    truncated: int,
) -> tuple:
    """Build edit scripts left to right and return the minimum-cost valid ``(cost, audit, role_sequence, turns)``."""
    insertions = [
        (0, "", ()),
        *((insert, "I", ((role, ""),)) for role in ("user", "assistant")),
    ]
    scripts = [(0, "", "", ())]
    for (_, role, text), error in zip(rows, errors, strict=True):
        penalty, edits = truncated * (error == "truncated"), [(delete, "D", ())]
        if error in (None, "truncated"):
            edits.append((penalty, "K", ((role, text),)))
            edits += [
                (rerole + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        scripts = _extend_edit_scripts(
            _extend_edit_scripts(_extend_edit_scripts(scripts, insertions), insertions),
            edits,
        )
    return min(
        script
        for script in _extend_edit_scripts(
            _extend_edit_scripts(scripts, insertions), insertions
        )
        if VALID_ROLE_SEQUENCE.fullmatch(script[2])
    )


def repair_conversation(
    rows: list[tuple],
    rerole: int = 1,
    delete: int = 2,
    insert: int = 5,
    truncated: int = 5,
) -> tuple:
    """Repair one conversation's ``(turn, role, text)`` rows and return its report values and repaired turns."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    errors = _find_turn_errors(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, _, turns = _find_min_cost_script(
        rows, errors, rerole, delete, insert, truncated
    )
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(errors.count, ("blank", "duplicate", "truncated")),
        sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
    return report, turns
