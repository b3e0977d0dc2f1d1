"""Pairs of words one edit apart, by composing minimal word acceptors with a one-edit transducer.

The words come in sets. All words of a set are equally long, and a set of words that are one character
shorter may stand beside it. Each set is an initial state of one minimal acceptor for all of them. The
composition reads two words at once: equal characters first, then one replaced or deleted character,
then equal characters to the end. Everything runs on whole arrays of states.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rivulet.llm.words import mix

END = np.uint64(0x5851F42D4C957F2D)
LABEL_BITS = 21
# what a composed state may still do: replace a character, delete one from the longer word, or nothing
REPLACE, DELETE, COPY = 0, 1, 2


class Acceptor(NamedTuple):
    """Minimal acceptor: arcs sorted by state and label, and how many words lie before each arc of its state."""

    label: np.ndarray
    target: np.ndarray
    before: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    end: int
    start: np.ndarray


def _fan(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs ``first, first + 1...`` of given lengths: the run of every element, and the element."""
    run = np.repeat(np.arange(len(count)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[run]


def build_acceptor(codes: np.ndarray, length: np.ndarray, begins: np.ndarray) -> Acceptor:
    """Minimal acceptor of sorted words, given as rows of character codes.

    ``begins`` marks the first word of each set. States with the same remaining words are one state;
    they are told by a 64-bit hash of their arcs, from the ends of the words to their beginnings.
    """
    differs = np.concatenate([codes[1:] != codes[:-1], np.ones((max(len(codes) - 1, 0), 1), bool)], axis=1)
    shared = np.concatenate([[-1], np.where(begins[1:], -1, differs.argmax(axis=1))])
    state = np.full(len(codes), END)
    arcs = []
    for depth in range(codes.shape[1] - 1, -1, -1):
        child = np.flatnonzero((shared <= depth) & (length > depth))
        parent = np.flatnonzero((shared < depth) & (length > depth))
        of = np.searchsorted(parent, child, side="right") - 1
        label, target = codes[child, depth].astype(np.uint64), state[child]
        state[parent] = mix(np.add.reduceat(mix(mix(label + np.uint64(1)) ^ target), np.searchsorted(of, np.arange(len(parent))))) if len(parent) else 0
        arcs.append((state[parent[of]], label, target, child - parent[of]))
    source, label, target, before = (np.concatenate(x) for x in zip(*arcs))
    order = np.lexsort((label, source))
    order = order[np.concatenate([[True], (np.diff(source[order]) != 0) | (np.diff(label[order]) != 0)])]
    states = np.unique(np.append(source, END))
    source = np.searchsorted(states, source[order])
    label = label[order].astype(np.int64)
    return Acceptor(label, np.searchsorted(states, target[order]), before[order], np.searchsorted(source, np.arange(len(states) + 1)),
                    source << LABEL_BITS | label, int(np.searchsorted(states, END)), np.searchsorted(states, state[begins]))


def _moves(machine: Acceptor, todo: np.ndarray, one: np.ndarray, two: np.ndarray):
    """All moves of composed states: source, what the target may still do, its two states, and its two word offsets."""
    label, target, before, first, keys = machine.label, machine.target, machine.before, machine.first, machine.keys

    def match(state: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state << LABEL_BITS | wanted
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return keys[at] == key, at

    source, arc = _fan(first[one], first[one + 1] - first[one])
    found, twin = match(two[source], label[arc])
    copied = source[found], todo[source[found]], target[arc[found]], target[twin[found]], before[arc[found]], before[twin[found]]

    # replace: every two arcs of a state, the smaller label first
    may = todo[source] == REPLACE
    s, a = source[may], arc[may]
    run, b = _fan(a + 1, first[one[s] + 1] - a - 1)
    replaced = s[run], np.full(len(run), COPY), target[a[run]], target[b], before[a[run]], before[b]

    # delete: skip an arc of the longer word, then match one with another label, so that each pair has one path
    may = todo[source] == DELETE
    s, a = source[may], arc[may]
    run, b = _fan(first[target[a]], first[target[a] + 1] - first[target[a]])
    other = label[b] != label[a[run]]
    run, b = run[other], b[other]
    found, twin = match(two[s[run]], label[b])
    run, b, twin = run[found], b[found], twin[found]
    deleted = s[run], np.full(len(run), COPY), target[b], target[twin], before[a[run]] + before[b], before[twin]
    return [np.concatenate(x) for x in zip(copied, replaced, deleted)]


def one_edit_pairs(codes: np.ndarray, length: np.ndarray, begins: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of words that differ by one edit, each pair once.

    Rows are sorted by set, and by codes inside a set; ``begins`` marks the first word of each set, and
    ``shorter`` the sets (by number) whose words are one character shorter than those of the set before,
    with which they are paired. Words end with a character that both words of any pair share.
    """
    machine = build_acceptor(codes, length, begins)
    rows = np.flatnonzero(begins)
    long, short = np.flatnonzero(~shorter), np.flatnonzero(shorter)
    todo = np.repeat([REPLACE, DELETE], [len(long), len(short)])
    one, two = np.concatenate([long, short - 1]), np.concatenate([long, short])
    u, v = rows[one], rows[two]

    # compose: levels of different composed states, and the moves between them
    pack = lambda todo, one, two: todo << 60 | one << 30 | two
    accepted = pack(COPY, machine.end, machine.end)
    level, at = np.unique(pack(todo, machine.start[one], machine.start[two]), return_inverse=True)
    levels, moves = [level], []
    while len(level):
        source, *reached, off_u, off_v = _moves(machine, level >> 60, level >> 30 & (1 << 30) - 1, level & (1 << 30) - 1)
        level, to = np.unique(pack(*reached), return_inverse=True)
        levels.append(level)
        moves.append((source, to, off_u, off_v))

    # trim: keep moves that lead to the end of two words
    alive = np.zeros(0, bool)
    for i in range(len(moves) - 1, -1, -1):
        source, to, off_u, off_v = moves[i]
        kept = (alive[to] if len(alive) else np.zeros(len(to), bool)) | (levels[i + 1][to] == accepted)
        order = np.flatnonzero(kept)
        order = order[np.argsort(source[order], kind="stable")]
        moves[i] = tuple(x[order] for x in moves[i])
        alive = np.zeros(len(levels[i]), bool)
        alive[source[order]] = True

    # enumerate: follow all paths at once; offsets add up to row numbers
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i, (source, to, off_u, off_v) in enumerate(moves):
        first = np.searchsorted(source, at)
        path, move = _fan(first, np.searchsorted(source, at, side="right") - first)
        u, v, at = u[path] + off_u[move], v[path] + off_v[move], to[move]
        done = levels[i + 1][at] == accepted
        pairs.append((u[done], v[done]))
        u, v, at = u[~done], v[~done], at[~done]
    return np.concatenate([x[0] for x in pairs]), np.concatenate([x[1] for x in pairs])
