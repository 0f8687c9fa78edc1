"""One partitioning step of a metric-space join under Jaccard distance, and its recursion within a task.

A region is either one group of sets to self-join, or a left and a right group to join with each other. A few pivots
are compared with every member, which finds all of the pivots' links (similar pairs). Every other member is assigned
to the Voronoi cell of its nearest pivot. By the triangle inequality, it can have a match in another cell only if that
cell's pivot is at most twice the distance threshold farther away than its own; it is then in the *window* for that
cell. Each cell, and each pair of opposing windows, forms a subregion (Jacox and Samet, 2008).

A cell is split into its *ball* (members linked to the pivot) and its *rim* (the rest). When only connected components
are needed, balls of connected pivots need not be joined, so a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

WITH_ITSELF, LEFT, RIGHT = 0, 1, 2
N_PIVOTS = 8

_ROUNDING_TOLERANCE = 1e-9


class Member(NamedTuple):
    """A shingle set in a region. `shingles` must be sorted and non-empty."""

    set_no: int
    side: int
    typicality: float
    shingles: np.ndarray


class Link(NamedTuple):
    """A pair of similar sets, higher id first, with their intersection and union sizes."""

    high: int
    low: int
    n_common: int
    n_union: int


class Placements(NamedTuple):
    """Assignments of members to subregions and join sides, as parallel arrays."""

    members: np.ndarray
    regions: np.ndarray
    sides: np.ndarray


@dataclass(frozen=True)
class MetricJoin:
    """Finds pairs of sets with a Jaccard similarity of at least `percent` percent.

    With `all_links`, every pair is returned; otherwise, enough pairs to preserve the connected components.
    """

    percent: int
    all_links: bool

    def split(
        self, members: Sequence[Member], pivots: Sequence[Member]
    ) -> tuple[list[Link], Placements]:
        """Return the links between `members` and `pivots`, and the subregion assignments of non-pivot members."""
        intersection = _intersection_sizes(members, pivots)
        union = np.add.outer(_sizes(members), _sizes(pivots)) - intersection
        is_linked = 100 * intersection >= self.percent * union
        member_ids, pivot_ids = (
            [member.set_no for member in group] for group in (members, pivots)
        )
        is_pivot = np.equal.outer(member_ids, pivot_ids)
        links = [
            Link(
                *sorted((member_ids[row], pivot_ids[col]), reverse=True),
                int(intersection[row, col]),
                int(union[row, col]),
            )
            for row, col in np.argwhere(is_linked & ~is_pivot)
        ]
        cells, probe_mask = self._windows(1 - intersection / union, is_linked)
        rows, probe_cells = np.nonzero(
            probe_mask & ~is_pivot.any(axis=1, keepdims=True)
        )
        member_cells = cells[rows]
        sides = np.array([member.side for member in members])[rows]
        sides = np.select(
            [
                sides != WITH_ITSELF,
                member_cells < probe_cells,
                member_cells > probe_cells,
            ],
            [sides, LEFT, RIGHT],
            WITH_ITSELF,
        )
        left_cell, right_cell = np.where(
            sides == RIGHT, [probe_cells, member_cells], [member_cells, probe_cells]
        )
        return links, Placements(
            rows, left_cell * probe_mask.shape[1] + right_cell, sides
        )

    def _windows(
        self, distance: np.ndarray, is_linked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's cell and a mask of the cells to probe for matches. Balls are numbered before rims."""
        n_members, n_pivots = distance.shape
        window_width = 2 * (1 - self.percent / 100) + _ROUNDING_TOLERANCE
        nearest_pivot = distance.argmin(axis=1)
        in_ball = is_linked[np.arange(n_members), nearest_pivot]
        rim_mask = distance - distance.min(axis=1, keepdims=True) <= window_width
        ball_mask = distance <= window_width
        if not self.all_links:
            connected = np.linalg.matrix_power(is_linked.T @ is_linked, n_pivots)
            ball_mask &= ~(in_ball[:, None] & connected[nearest_pivot])
        return np.where(in_ball, nearest_pivot, nearest_pivot + n_pivots), np.hstack(
            [ball_mask, rim_mask]
        )

    def join(self, members: Sequence[Member]) -> Iterator[Link]:
        """Yield the links of a region that fits in memory. The output may contain duplicates."""
        regions = [
            sorted(members, key=lambda member: (-member.typicality, member.set_no))
        ]
        while regions:
            region = regions.pop()
            n_pairs = _n_pairs(
                np.bincount([member.side for member in region], minlength=3)
            )
            if not n_pairs:
                continue
            pivots = _choose_pivots(region)
            links, placements = self.split(region, pivots)
            yield from links
            sizes = np.bincount(
                3 * placements.regions + placements.sides,
                minlength=3 * (2 * len(pivots)) ** 2,
            )
            remaining_pairs = _n_pairs(sizes.reshape(-1, 3).T)
            if 2 * remaining_pairs.sum() > n_pairs:
                # The windows are too wide to justify replicating members. Retry with different pivots.
                regions.append([region[row] for row in np.unique(placements.members)])
                continue
            for subregion in np.flatnonzero(remaining_pairs):
                in_subregion = placements.regions == subregion
                rows, sides = (
                    placements.members[in_subregion],
                    placements.sides[in_subregion],
                )
                regions.append(
                    [region[row]._replace(side=side) for row, side in zip(rows, sides)]
                )


def _n_pairs(side_sizes: np.ndarray) -> np.ndarray:
    n_self_join, n_left, n_right = side_sizes
    return n_self_join * (n_self_join - 1) // 2 + n_left * n_right


def _choose_pivots(region: Sequence[Member]) -> list[Member]:
    """Select evenly spaced pivots from the smaller side, in descending order of typicality."""
    sides = (
        [member for member in region if member.side == side]
        for side in (WITH_ITSELF, LEFT, RIGHT)
    )
    smaller_side = min(filter(None, sides), key=len)
    return smaller_side[:: max(len(smaller_side) // N_PIVOTS, 1)][:N_PIVOTS]


def _sizes(members: Sequence[Member]) -> np.ndarray:
    return np.array([len(member.shingles) for member in members])


def _intersection_sizes(
    members: Sequence[Member], pivots: Sequence[Member]
) -> np.ndarray:
    """Count the shingles each member shares with each pivot."""
    sizes = _sizes(members)
    shingles = np.concatenate([member.shingles for member in members])
    starts = np.cumsum(sizes) - sizes
    match_masks = (
        pivot_set.take(np.searchsorted(pivot_set, shingles), mode="clip") == shingles
        for *_, pivot_set in pivots
    )
    return np.column_stack(
        [np.add.reduceat(mask, starts, dtype=np.int64) for mask in match_masks]
    )
