"""Pure-Python reference for conversation repair, storing each audit trail as a full string."""

import heapq
import re
from collections import defaultdict
from itertools import pairwise

_COMPLETE_ROLES_PATTERN = re.compile("(s?(ua)+)?")
_ROLES_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def group_by_conversation(rows) -> dict:
    """Group rows by ``conv_id`` into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for conv_id, turns in conversations.items()
    }


def detect_faults(turns: list[tuple]) -> str:
    faults, seen = "", set()
    for _, role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not stripped or (role, text) in seen:
            faults += "d" if stripped else "b"
        else:
            faults += "-" if stripped[-1] in ".!?" else "t"
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    messages: list[tuple], faults: str
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit trail and (role, text) messages of the minimum-cost repair.

    Uses uniform-cost search over edits, breaking ties lexicographically by audit trail.
    """
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not _ROLES_PREFIX_PATTERN.fullmatch(initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(messages) and _COMPLETE_ROLES_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        visited.add((position, initials[-1:]))
        transitions = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            transitions.append((3, "D", []))
            if faults[position] not in "bd":
                penalty, text = faults[position] == "t", messages[position][1]
                transitions.append((penalty, "K", [messages[position]]))
                transitions += [
                    (2 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
        for edit_cost, edit, added in transitions:
            next_position = position + (edit != "I")
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, next_position, repaired + added)
            )


def report_and_repair(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return a conversation's report and its repaired (role, text) messages.

    The report is (gaps, blank, duplicate, truncated, illegal, cost, audit).
    """
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults = detect_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair([row[1:] for row in turns], faults)
    return (gaps, *map(faults.count, "bdt"), illegal_transitions, cost, audit), repaired
