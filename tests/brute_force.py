"""Brute-force reference implementations of the iterative and combinatorial operators."""

import statistics
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def sigma_clip(values: Sequence[float], n_sigma: float) -> tuple:
    """Sigma-clip values and return (input count, retained count, iterations, mean, sample SD)."""
    remaining, iterations = list(values), 0
    while True:
        mean = statistics.mean(remaining)
        sd = statistics.stdev(remaining) if len(remaining) > 1 else None
        inliers = [
            value for value in remaining if not sd or abs(value - mean) <= n_sigma * sd
        ]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), iterations, mean, sd
        remaining, iterations = inliers, iterations + 1


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def effects(rows: Sequence[tuple[str, str, float]]) -> list[tuple]:
    """Fit fixed effects to (state, industry, value) rows by OLS on the full design matrix."""
    edges = [(("state", state), ("industry", industry)) for state, industry, _ in rows]
    counts = Counter(level for edge in edges for level in edge)
    design = np.array([[level in edge for level in counts] for edge in edges], float)
    values = np.array([value for *_, value in rows])
    effect = dict(
        zip(counts, np.linalg.lstsq(design, values - values.mean())[0], strict=True)
    )
    for component in components(edges):
        states = [level for level in component if level[0] == "state"]
        shift = np.average(
            [effect[s] for s in states], weights=[counts[s] for s in states]
        )
        for level in component:
            effect[level] += -shift if level[0] == "state" else shift
    return [(*level, counts[level], effect[level]) for level in counts]


def rake(cells: dict, state_targets: dict, sector_targets: dict) -> dict:
    """Run 50 iterations of iterative proportional fitting on cells keyed by (state, sector)."""
    scale = sum(state_targets[s] for s in {state for state, _ in cells}) / sum(
        sector_targets[s] for s in {sector for _, sector in cells}
    )
    sector_targets = {sector: count * scale for sector, count in sector_targets.items()}
    for _ in range(50):
        for axis, targets in ((1, sector_targets), (0, state_targets)):
            sums = defaultdict(float)
            for key, value in cells.items():
                sums[key[axis]] += value
            cells = {
                key: v * targets[key[axis]] / sums[key[axis]]
                for key, v in cells.items()
            }
    return cells


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        row = [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]
