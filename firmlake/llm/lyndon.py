"""Batched Lyndon array construction using the first phase of Baier's suffix sorting algorithm (Baier, 2016).

A Lyndon word is smaller than all of its proper suffixes, and the Lyndon array gives the longest one at each position.
Each position starts with its own symbol as its *context*, and positions with equal contexts form a group. Groups are
processed (*closed*) in descending order. A closed position's context is appended to that of its *parent*, the nearest
preceding open position, which then moves to a new group directly above its old one. When a position is closed, its
context is its longest Lyndon word, so no suffix sorting or word comparison is needed.
"""

from itertools import groupby

import numpy as np

# One vectorised step costs about as much as this many steps in plain Python.
MIN_LOCKSTEP_SEQUENCES = 24


def lyndon_lengths(
    ranks: np.ndarray,
    sentinels: np.ndarray,
    min_lockstep_sequences: int = MIN_LOCKSTEP_SEQUENCES,
) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position of concatenated sequences, or 0 at ``sentinels``.

    Each sequence must start with a sentinel ranked below the rest of that sequence and above all earlier sequences.
    Time and memory are linear in the total length. ``min_lockstep_sequences`` only affects performance.
    """
    groups = _Groups(ranks)
    lower_bounds = sentinels + 1
    cursors = np.append(sentinels[1:], len(ranks))
    while True:
        is_active = cursors > lower_bounds
        lower_bounds = lower_bounds[is_active]
        cursors = cursors[is_active]
        if len(cursors) < max(min_lockstep_sequences, 1):
            break
        cursors = groups.close_one_of_each(cursors)
    for cursor, lower_bound in zip(cursors.tolist(), lower_bounds.tolist()):
        groups.close_all(cursor, lower_bound)
    lengths = groups.end - np.arange(len(ranks), dtype=np.int32)
    lengths[sentinels] = 0
    return lengths


class _Groups:
    """Group state for all sequences. A group occupies consecutive slots, one per member, and its ID is its first slot.

    Indexed by position: ``group`` (group ID), ``end`` (context end) and ``before`` (previous open position).
    Indexed by slot: ``size`` (size of the group starting there) and ``top`` (ID of the group ending there).
    ``roll`` is an append-only buffer listing each group's members in order, with offsets in ``listed_at`` and counts in
    ``listed``. Stale entries for members that have since moved are skipped when the group is closed.
    """

    def __init__(self, ranks: np.ndarray):
        count = len(ranks)
        sizes = np.bincount(ranks).astype(np.int32)
        group_starts = np.cumsum(sizes, dtype=np.int32) - sizes
        self.group = group_starts[ranks]
        self.top = np.repeat(group_starts, sizes)
        self.size = np.repeat(sizes, sizes)
        self.roll = np.empty(2 * count, np.int32)
        self.enrolled = count
        self.roll[:count] = np.sort(
            ranks.astype(np.int64) << 32 | np.arange(count, dtype=np.int32)
        )
        self.listed_at, self.listed = np.arange(count, dtype=np.int32), self.size.copy()
        self.end = self.listed_at + 1
        self.before = np.arange(-1, count, dtype=np.int32)

    def close_one_of_each(self, cursors: np.ndarray) -> np.ndarray:
        """Close the group directly below each sequence's cursor and return the IDs of those groups."""
        group_ids = self.top.take(cursors - 1)
        member_counts = self.listed.take(group_ids)
        end_offsets = member_counts.cumsum()
        members = self.roll.take(
            (self.listed_at.take(group_ids) + member_counts - end_offsets).repeat(
                member_counts
            )
            + np.arange(end_offsets[-1])
        )
        members = members[self.group.take(members) == group_ids.repeat(member_counts)]

        # Consecutive members form a chain and share the parent of its first member.
        predecessors = self.before.take(members)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        chain_offsets = is_boundary.nonzero()[0]
        parents = predecessors.take(chain_offsets[:-1])
        ends = self.end.take(members[is_boundary[1:]])
        self.end[parents], self.before[ends] = ends, parents

        should_move = self.size.take(self.group.take(parents)) > 1
        self._move_up(
            parents[should_move], (chain_offsets[1:] - chain_offsets[:-1])[should_move]
        )
        return group_ids

    def _move_up(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move parents to the top slots of their groups, creating one new group per distinct child count."""
        keys = self.group.take(parents).astype(np.int64) << 32 | child_counts
        order = keys.argsort(kind="stable")
        parents = parents.take(order)
        keys = keys.take(order)
        old_groups = keys >> 32
        run_starts = keys.searchsorted(keys)
        sizes = keys.searchsorted(keys, "right") - run_starts
        shift = self.size.take(old_groups) - old_groups.searchsorted(
            old_groups, "right"
        )
        remaining_sizes = shift + old_groups.searchsorted(old_groups)
        new_groups = old_groups + shift + run_starts
        (
            self.size[old_groups],
            self.top[old_groups + np.maximum(remaining_sizes - 1, 0)],
        ) = (remaining_sizes, old_groups)
        self.size[new_groups], self.top[new_groups + sizes - 1], self.group[parents] = (
            sizes,
            new_groups,
            new_groups,
        )
        self.listed_at[new_groups], self.listed[new_groups] = (
            self.enrolled + run_starts,
            sizes,
        )
        self.roll[self.enrolled : self.enrolled + len(parents)] = parents
        self.enrolled += len(parents)

    def close_all(self, cursor: int, lower_bound: int) -> None:
        """Close the remaining groups of one sequence, using a scalar version of :meth:`close_one_of_each`."""
        arrays = (
            self.group,
            self.end,
            self.before,
            self.size,
            self.top,
            self.roll,
            self.listed_at,
            self.listed,
        )
        group, end, predecessors, size, top, members, member_offsets, member_counts = (
            map(memoryview, arrays)
        )
        while cursor > lower_bound:
            cursor, child_counts = top[cursor - 1], {}
            for member in members[
                member_offsets[cursor] : member_offsets[cursor] + member_counts[cursor]
            ]:
                if group[member] == cursor:
                    parent = predecessors[end[member]] = predecessors[member]
                    end[parent] = end[member]
                    if size[group[parent]] > 1:
                        child_counts[parent] = child_counts.get(parent, 0) + 1
            if not child_counts:
                continue
            moves = sorted(
                [
                    ((group[parent], -count), parent)
                    for parent, count in child_counts.items()
                ]
            )
            for (old_group, _), group_moves in groupby(moves, lambda move: move[0]):
                parents = [parent for _, parent in group_moves]
                size[old_group] -= len(parents)
                new_group = old_group + size[old_group]
                top[max(new_group - 1, old_group)] = old_group
                top[new_group + len(parents) - 1], member_offsets[new_group] = (
                    new_group,
                    self.enrolled,
                )
                size[new_group] = member_counts[new_group] = len(parents)
                for parent in parents:
                    group[parent], members[self.enrolled] = new_group, parent
                    self.enrolled += 1
