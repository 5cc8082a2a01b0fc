"""Sum the values of many queries' terms at once, adding what queries share only once.

Queries are bags of terms.  Pairs of terms that stand in several queries become
nodes of their own, pairs of such nodes again, until nothing is shared any more.
A node's accumulator is the sum of its two parts for a block of documents; it is
computed once, and a query adds up the few nodes that remain of it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 32  # terms of similar frequency that a term is paired with; more find more to share


@dataclass
class SharedSums:
    """A plan that turns rows of term values into rows of query values."""

    terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]  # parts of each new node; later levels use earlier ones
    members: np.ndarray  # nodes of all queries, one query after the other
    starts: np.ndarray  # where each query's nodes begin

    @property
    def nodes(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    def additions(self) -> int:
        """Row additions that one evaluation takes."""
        return self.nodes - self.terms + len(self.members) - len(self.starts)

    def evaluate(self, values: np.ndarray) -> np.ndarray:
        """One row per query from one row per term; columns are independent."""
        rows = np.empty((self.nodes, values.shape[1]), dtype=values.dtype)
        rows[: self.terms] = values
        at = self.terms
        for left, right in self.levels:
            np.add(rows[left], rows[right], out=rows[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(rows[self.members], self.starts, axis=0)


def _shared_pairs(queries: list[list[int]]) -> list[tuple[int, int]]:
    """Pairs of nodes that occur together in two queries or more, the most frequent first."""
    uses = Counter(node for query in queries for node in query)
    pairs: Counter[tuple[int, int]] = Counter()
    for query in queries:
        query.sort(key=lambda node: (-uses[node], node))
        pairs.update({(a, b) for i, a in enumerate(query) for b in query[i + 1 : i + 1 + NEIGHBOURS]})
    return [pair for pair, count in sorted(pairs.items(), key=lambda p: (-p[1], p[0])) if count > 1]


def share(queries: list[list[int]], terms: int) -> SharedSums:
    """Plan the sums of non-empty queries over terms 0 to ``terms`` - 1."""
    queries = [list(query) for query in queries]
    levels, nodes = [], terms
    while pairs := _shared_pairs(queries):
        rank = {pair: i for i, pair in enumerate(pairs)}
        chosen: Counter[int] = Counter()
        merges = []
        for query in queries:
            here = sorted({rank[pair] for i, a in enumerate(query) for b in query[i + 1 : i + 1 + NEIGHBOURS] if (pair := (a, b)) in rank})
            free, taken = Counter(query), []
            for r in here:  # each node of a query goes into one pair at most
                need = Counter(pairs[r])
                if all(free[node] >= n for node, n in need.items()):
                    free -= need
                    taken.append(r)
            merges.append(taken)
            chosen.update(taken)
        used = sorted(r for r, count in chosen.items() if count > 1)
        if not used:
            break
        names = {r: nodes + i for i, r in enumerate(used)}
        for query, taken in zip(queries, merges):
            rest = Counter(query)
            made = [r for r in taken if r in names]
            for r in made:
                rest -= Counter(pairs[r])
            query[:] = [*rest.elements(), *(names[r] for r in made)]
        levels.append(tuple(np.array([pairs[r][side] for r in used]) for side in (0, 1)))
        nodes += len(used)
    sizes = [len(query) for query in queries]
    return SharedSums(terms, levels, np.array([node for query in queries for node in query], dtype=np.int64),
                      np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64))
