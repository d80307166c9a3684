"""Find the minimum-cost edits that make conversation turns alternate, using dynamic programming.

An audit is an edit script with one letter per edit: Delete, Insert, Keep or Rerole (reassign the
role). The DP state is the role initial of the last repaired turn. Cost ties are broken by taking
the smallest audit in ASCII order, so every tie requires comparing two audits. Audits are stored as
linked nodes with shared prefixes, so appending an edit takes constant time, and a comparison takes
a number of steps logarithmic in the distance to their common ancestor.
"""

from collections.abc import Sequence
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# The cost of each edit, and the extra penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# A valid conversation is an optional system turn followed by user/assistant pairs. Each state maps
# to the role initials allowed next; the first is the one that an insert or rerole assigns.
START_STATE = ""
ALLOWED_NEXT_ROLES = {START_STATE: "us", "s": "u", "a": "u", "u": "a"}
FINAL_EDITS = {START_STATE: "", "s": "II", "a": "", "u": "I"}

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


class Trail:
    """An audit as a trie node: its last edit, a rolling hash and a binary-lifting ancestor table.

    Ancestors 1, 2, 4... edits back are computed lazily, since most are never needed. Trails can
    only be compared if they share a root under which each distinct audit has exactly one node.
    """

    __slots__ = ("_ancestors", "digest", "edit", "length")

    def __init__(self, parent: "Trail | None" = None, edit: str = ""):
        self.edit = edit
        self.length = 0
        self.digest = 0
        self._ancestors = [parent]
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * _HASH_BASE + ord(edit)) % _HASH_MODULUS

    def ancestor(self, level: int) -> "Trail":
        """Return the node ``2 ** level`` edits back, which must exist."""
        ancestors = self._ancestors
        while len(ancestors) <= level:
            ancestors.append(ancestors[-1].ancestor(len(ancestors) - 1))
        return ancestors[level]

    def prefix(self, length: int) -> "Trail":
        """Return the node for the first ``length`` edits, or this node if it has fewer."""
        node = self
        while node.length > length:
            node = node.ancestor((node.length - length).bit_length() - 1)
        return node

    def common_length(self, other: "Trail") -> int:
        """Return the length of the longest common prefix.

        Uses a galloping search: the step size doubles while the ancestors' hashes differ and
        halves while they match. Equal prefixes are the same node, so matches are verified by
        identity and the search continues after a hash collision.
        """
        a = self.prefix(other.length)
        b = other.prefix(self.length)
        level = 0
        while a is not b:
            level = min(level, a.length.bit_length() - 1)
            ancestor_a = a.ancestor(level)
            ancestor_b = b.ancestor(level)
            if level and ancestor_a.digest == ancestor_b.digest:
                level -= 1
            else:
                a, b, level = ancestor_a, ancestor_b, level + 1
        return a.length

    def __lt__(self, other: "Trail") -> bool:
        prefix_length = self.common_length(other)
        if prefix_length == min(self.length, other.length):
            return self.length < other.length
        return (
            self.prefix(prefix_length + 1).edit < other.prefix(prefix_length + 1).edit
        )

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestor(0)
        return "".join(reversed(edits))


class RepairPath(NamedTuple):
    """The optimal repair of a segment of turns between two states, yielding ``n_turns`` turns."""

    entry: str
    exit: str
    cost: int
    n_turns: int
    audit: str = ""


def passages(
    role_initials: str, fault_codes: str, entry_state: str
) -> list[RepairPath]:
    """Return a segment's optimal repair path to each reachable exit state, sorted by audit.

    Insertions are attached to the following turn, so no audit of a segment is a prefix of another
    and the audits of consecutive segments can be chosen sequentially.
    """
    best = {entry_state: (0, Trail())}
    for role, fault in zip(role_initials, fault_codes, strict=True):
        for state, next_roles in ALLOWED_NEXT_ROLES.items():
            if state in best:
                _update_best_path(best, next_roles[0], *best[state], "I")
        previous_best, best = best, {}
        for state, (cost, trail) in previous_best.items():
            _update_best_path(best, state, cost, trail, "D")
            if fault in (SOUND, TRUNCATED):
                retain_cost = cost + TRUNCATION_COST * (fault == TRUNCATED)
                if role in ALLOWED_NEXT_ROLES[state]:
                    _update_best_path(best, role, retain_cost, trail, "K")
                _update_best_path(
                    best, ALLOWED_NEXT_ROLES[state][0], retain_cost, trail, "R"
                )
    audits = (
        (state, str(best[state][1])) for state in sorted(best, key=lambda s: best[s][1])
    )
    return [
        RepairPath(entry_state, s, best[s][0], len(a) - a.count("D"), a)
        for s, a in audits
    ]


def select_best_paths(segments: Sequence[Sequence[RepairPath]]) -> list[int]:
    """Return the path index per segment that minimises total cost, breaking ties by audit order."""
    cost_to_go = {
        state: EDIT_COSTS["I"] * len(edits) for state, edits in FINAL_EDITS.items()
    }
    choices = []
    for segment in reversed(segments):
        best = {}
        for index, path in enumerate(segment):
            candidate = path.cost + cost_to_go[path.exit], index
            best[path.entry] = min(candidate, best.get(path.entry, candidate))
        cost_to_go = {state: cost for state, (cost, _) in best.items()}
        choices.append(best)
    state, selected_indices = START_STATE, []
    for segment, best in zip(segments, reversed(choices), strict=True):
        selected_indices.append(best[state][1])
        state = segment[selected_indices[-1]].exit
    return selected_indices


def compose_paths(
    segments: Sequence[Sequence[RepairPath]],
) -> list[tuple[RepairPath, tuple[int, ...]]]:
    """Return the optimal paths across consecutive segments, each with its per-segment path indices.

    As for a single segment, paths with the same entry state are sorted by audit. The resulting
    paths can therefore be composed again or passed to ``select_best_paths`` as one segment.
    """
    best = {(path.entry, path.entry): (0, (), 0) for path in segments[0]}
    for segment in segments:
        previous_best, best = best, {}
        for (entry_state, state), (cost, choices, n_turns) in previous_best.items():
            for index, path in enumerate(segment):
                if path.entry == state:
                    candidate = (
                        cost + path.cost,
                        (*choices, index),
                        n_turns + path.n_turns,
                    )
                    best[entry_state, path.exit] = min(
                        candidate, best.get((entry_state, path.exit), candidate)
                    )
    sorted_paths = sorted(
        (choices, *endpoints, cost, n) for endpoints, (cost, choices, n) in best.items()
    )
    return [
        (RepairPath(*path_fields), choices) for choices, *path_fields in sorted_paths
    ]


def _update_best_path(
    best: dict, state: str, cost: int, trail: Trail, edit: str
) -> None:
    cost += EDIT_COSTS[edit]
    if state not in best or cost < best[state][0]:
        best[state] = cost, Trail(trail, edit)
    elif cost == best[state][0]:
        best[state] = cost, min(best[state][1], Trail(trail, edit))
