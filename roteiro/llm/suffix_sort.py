"""Deep-shallow sorting of suffixes that share long prefixes.

Strings are first split by single characters, three ways around a pivot, down to a shallow
depth. Groups that are still tied there tend to agree for long, so they are ordered by a blind
trie, whose nodes keep only where strings first differ: each string is compared in full once.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHALLOW = 8


def common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def _letter(string: bytes, depth: int) -> int:
    return string[depth] if depth < len(string) else -1


def _blind_trie(strings: list[bytes], members: list[int]) -> list[int]:
    """The members in order, by a trie of [depth, {letter: node}, any leaf below]; leaves are lists of equal strings."""
    root: list = [members[0]]
    for new in members[1:]:
        node, string = root, strings[new]
        while isinstance(node[-1], tuple):
            depth, children, leaf = node[-1]
            node = children.get(_letter(string, depth)) or [leaf]
        depth = common(string, strings[node[0]])
        letter, old = _letter(string, depth), _letter(strings[node[0]], depth)
        if letter == old:  # both end here
            node_of = root
            while isinstance(node_of[-1], tuple):
                node_of = node_of[-1][1][_letter(string, node_of[-1][0])]
            node_of.append(new)
            continue
        node = root
        while isinstance(node[-1], tuple) and node[-1][0] < depth:
            node = node[-1][1][_letter(string, node[-1][0])]
        if isinstance(node[-1], tuple) and node[-1][0] == depth:
            node[-1][1][letter] = [new]
        else:
            below = list(node)
            leaf = below[-1][2] if isinstance(below[-1], tuple) else below[0]
            node[:] = [(depth, {old: below, letter: [new]}, leaf)]

    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node[-1], tuple):
            todo += [child for _, child in sorted(node[-1][1].items(), reverse=True)]
        else:
            out += node
    return out


def suffix_order(strings: list[bytes], depth: int = 0) -> tuple[list[int], list[int]]:
    """The strings' order and the prefix length that each shares with the one before it.

    All strings must agree on their first ``depth`` bytes.
    """
    order: list[int] = []
    todo = [(list(range(len(strings))), depth)]
    while todo:
        members, at = todo.pop()
        if len(members) < 2:
            order += members
        elif at >= depth + SHALLOW:
            order += _blind_trie(strings, members)
        else:
            pivot = _letter(strings[members[len(members) // 2]], at)
            less, same, more = [], [], []
            for m in members:
                letter = _letter(strings[m], at)
                (less if letter < pivot else more if letter > pivot else same).append(m)
            if pivot < 0:
                order += same
                same = []
            todo += [(more, at), (same, at + 1), (less, at)]
    return order, [0, *(common(strings[a], strings[b]) for a, b in zip(order, order[1:]))][:len(order)]
