"""Brute-force reference implementations for validating Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise


def group_rows(
    rows: Iterable[Mapping], *keys: str, order: str | None = None
) -> dict[tuple, list[Mapping]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]) if order else rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def distance_metres(a: Mapping, b: Mapping) -> float:
    def to_unit_vector(position: Mapping) -> tuple[float, ...]:
        lat = math.radians(position["latitude"])
        lon = math.radians(position["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def distance_to_segment(point: Mapping, start: Mapping, end: Mapping) -> float:
    p, a, b = (complex(row["x"], row["y"]) for row in (point, start, end))
    fraction = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
    return abs(p - a - fraction * (b - a))


def count_douglas_peucker_points(line: Sequence[Mapping], tolerance: float) -> int:
    """Count the points retained by Douglas-Peucker simplification at the given tolerance."""
    count = min(len(line), 2)
    pending_segments = [(0, len(line) - 1)]
    while pending_segments:
        start, end = pending_segments.pop()
        distances = {
            index: distance_to_segment(line[index], line[start], line[end])
            for index in range(start + 1, end)
        }
        if (
            distances
            and distances[farthest := max(distances, key=distances.get)] > tolerance
        ):
            count += 1
            pending_segments += [(start, farthest), (farthest, end)]
    return count


def assert_valid_simplification(
    line: Sequence[Mapping], simplified: Sequence[Mapping], tolerance: float
) -> None:
    index_by_point = {
        (point["event_time"], point["x"], point["y"]): index
        for index, point in enumerate(line)
    }
    indices = [
        index_by_point[point["event_time"], point["x"], point["y"]]
        for point in simplified
    ]
    assert (indices[0], indices[-1]) == (0, len(line) - 1)
    assert [point["skipped"] for point in simplified] == [
        end - start - 1 for start, end in pairwise([-1, *indices])
    ]
    for start, end in pairwise(indices):
        assert start < end
        assert all(
            distance_to_segment(point, line[start], line[end]) <= tolerance + 1e-9
            for point in line[start:end]
        )


def strengths(contests: Sequence[tuple[str, str]]) -> dict[str, float]:
    """Fit Bradley-Terry strengths to (winner, loser) pairs using Zermelo's iteration.

    As a prior, each boat gets one win and one loss against an opponent of strength 1.
    """
    wins = Counter(winner for winner, _ in contests)
    pair_counts = Counter(contests)
    strength = {boat: 1.0 for pair in contests for boat in pair}
    while True:
        denominator = {boat: 2 / (value + 1) for boat, value in strength.items()}
        for pair, count in pair_counts.items():
            for boat in pair:
                denominator[boat] += count / (strength[pair[0]] + strength[pair[1]])
        previous, strength = strength, {
            boat: (wins[boat] + 1) / denominator[boat] for boat in strength
        }
        if all(
            math.isclose(previous[boat], strength[boat], rel_tol=1e-10)
            for boat in strength
        ):
            return strength
