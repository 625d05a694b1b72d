"""A context-tree weighting model of bytes, fitted from byte n-gram counts.

Each byte is eight binary decisions. For every decision there is a context tree
over the preceding bytes, up to ``DEPTH`` of them. A node holds the
Krichevsky-Trofimov estimate of its own counts and weighs it against the product of
its children, half and half a priori, so the data decide how deep to look. A
prediction mixes the estimates of all nodes on its path with these weights; below
the last node that the training texts reached, both values of a bit are equally likely.

Contexts that end in the same ``TOP`` bytes form a subtree of their own, which needs
nothing of the others but their sum at its root. Subtrees are therefore fitted
in separate tasks, and only the shorter contexts above them in one place.

A gram is a context of ``DEPTH`` bytes and the byte after it, packed big-endian. A
node is named by its context and, in the lowest byte, the bits decided before it after a leading one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

DEPTH = 5
#: With three bytes fixed, a subtree has at most 2**24 grams; the contexts above have at most 2**24 nodes a depth.
TOP = 3
_HALF = math.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for positive x: Stirling's series after moving small arguments up by eight."""
    small = x < 8
    moved = np.where(small, x + 8, x)
    series = (moved - 0.5) * np.log(moved) - moved + 0.5 * math.log(2 * math.pi) + 1 / (12 * moved) - 1 / (360 * moved**3) + 1 / (1260 * moved**5)
    product = np.ones_like(moved)
    for k in range(8):
        product *= np.where(small, x + k, 1.0)
    return series - np.log(product)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, ascending, and the sums of each of ``values`` by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def _low_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * n) - 1)


@dataclass
class Level:
    """The nodes of one depth: their counts, weighted log probability, and the weight of their own estimate."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log: np.ndarray
    stop: np.ndarray


def deepest_level(grams: np.ndarray, counts: np.ndarray) -> Level:
    """The nodes with contexts of ``DEPTH`` bytes."""
    context, byte = grams >> np.uint64(8) << np.uint64(8), grams & np.uint64(255)
    nodes = [context | np.uint64(1 << bit) | byte >> np.uint64(8 - bit) for bit in range(8)]
    is_one = np.concatenate([byte >> np.uint64(7 - bit) & np.uint64(1) for bit in range(8)]).astype(bool)
    counts = np.tile(counts.astype(float), 8)
    node, zeros, ones = add_up(np.concatenate(nodes), np.where(is_one, 0, counts), np.where(is_one, counts, 0))
    return Level(node, zeros, ones, log_kt(zeros, ones), np.ones(len(node)))


def weighed(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Level:
    """Nodes whose children have the log probability ``below`` together."""
    own = log_kt(zeros, ones)
    log = np.logaddexp(own, below) + _HALF
    return Level(node, zeros, ones, log, np.exp(own + _HALF - log))


def parents(level: Level, depth: int) -> tuple[np.ndarray, ...]:
    """``(node, zeros, ones, below)`` of the contexts one byte shorter than those of ``level``, which have ``depth`` bytes."""
    return add_up(_low_bytes(level.node, depth), level.zeros, level.ones, level.log)


def fit_levels(level: Level, depth: int, shortest: int) -> list[Level]:
    """``level``, whose contexts have ``depth`` bytes, and those above it down to ``shortest`` bytes; shortest first."""
    levels = [level]
    for d in range(depth, shortest, -1):
        levels.insert(0, weighed(*parents(levels[0], d)))
    return levels


@dataclass
class Mixture:
    """What each node of one depth predicts: ``settled`` for a one by the nodes down to it; ``open`` is the weight left for deeper ones."""

    node: np.ndarray
    settled: np.ndarray
    open: np.ndarray


def mixtures(levels: list[Level], above: list[Mixture]) -> list[Mixture]:
    """``above``, the mixtures of all shorter contexts, followed by those of ``levels``."""
    out = list(above)
    for level in levels:
        settled, left = np.zeros(len(level.node)), np.ones(len(level.node))
        if out:
            at = np.searchsorted(out[-1].node, _low_bytes(level.node, len(out)))
            settled, left = out[-1].settled[at], out[-1].open[at]
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        out.append(Mixture(level.node, settled + left * level.stop * estimate, left * (1 - level.stop)))
    return out


def log2_probabilities(grams: np.ndarray, model: list[Mixture]) -> np.ndarray:
    """For each gram the log2 probability of its last byte after the others."""
    out = np.zeros(len(grams))
    byte = grams & np.uint64(255)
    for bit in range(8):
        node = grams >> np.uint64(8) << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
        one, asked = np.full(len(grams), 0.5), np.arange(len(grams))
        for depth in range(len(model) - 1, -1, -1):
            known = model[depth]
            if not len(asked) or not len(known.node):
                continue
            name = _low_bytes(node[asked], depth + 1)
            at = np.minimum(np.searchsorted(known.node, name), len(known.node) - 1)
            found = known.node[at] == name
            one[asked[found]] = known.settled[at[found]] + known.open[at[found]] / 2
            asked = asked[~found]
        out += np.log2(np.where(byte >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return out
