"""Remove byte strings that stand anywhere else in a collection, found with suffix arrays.

Segments on the same route have the hashed run in common that leads there, so they can be laid on
top of each other. They are cut wherever any two of them begin or cease to agree; what lies between
cuts becomes one symbol. The suffix array is built over these short symbol strings, and common
prefixes of neighbours in it, counted in bytes, are the shared strings. Segments that repeat
within themselves have no single position to be laid on and stay strings of bytes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql import DataFrame

from blotter.llm.passages import Body, Cover, Passages, cut, trim
from blotter.llm.suffixes import suffix_array
from blotter.llm.texts import RunHashes, Slice

LEAST_BYTES = 400
GRAM_BYTES = 200


def shared_prefixes(strings: list[list[int]], widths: list[list[int]], least: int) -> list[list[tuple[int, int]]]:
    """For each string, the ranges of at least ``least`` bytes that also start elsewhere.

    ``widths`` gives the bytes that each symbol stands for. All strings share one suffix array;
    a different separator after each keeps matches from running on.
    """
    values = {v: i for i, v in enumerate(sorted({v for s in strings for v in s}), len(strings) + 1)}
    text: list[int] = []
    width: list[int] = []
    owner: list[int] = []
    for i, (string, own) in enumerate(zip(strings, widths)):
        text += [*map(values.__getitem__, string), i + 1]
        width += [*own, 0]
        owner += [i] * (len(string) + 1)
    offset = np.concatenate([[0], np.cumsum(width)]).tolist()
    order = suffix_array(text)
    rank = [0] * len(order)
    for at, s in enumerate(order):
        rank[s] = at
    best = [0] * len(order)
    same = 0
    for s in range(len(text)):
        if rank[s]:
            other = order[rank[s] - 1]
            while text[s + same] == text[other + same]:
                same += 1
            best[s] = max(best[s], offset[s + same] - offset[s])
            best[other] = max(best[other], offset[s + same] - offset[s])
            same = max(same - 1, 0)
        else:
            same = 0
    found: list[list[tuple[int, int]]] = [[] for _ in strings]
    begin = [offset[bisect_left(owner, i)] for i in range(len(strings))]
    for s, size in enumerate(best):
        if size >= least:
            low = offset[s] - begin[owner[s]]
            ranges = found[owner[s]]
            if ranges and ranges[-1][1] >= low:
                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], low + size))
            else:
                ranges.append((low, low + size))
    return found


def _agreement(strings: list[bytes]) -> set[int]:
    """Lengths at which any two strings cease to agree: those of neighbours once sorted."""
    ordered = sorted(strings)
    return {_common(a, b) for a, b in zip(ordered, ordered[1:])}


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def _anchors(contents: list[bytes], wanted: Passages) -> list[int | None]:
    """Where the run that routes each segment stands, or None if it stands there more than once."""
    found: list[int | None] = []
    for content in contents:
        data = np.frombuffer(content, dtype=np.uint8)
        symbols = Slice(0, data, np.array([0, len(data)])).bytes()
        n = len(data) - wanted.gram + 1
        grams = RunHashes(symbols.hash).of(slice(0, n), slice(wanted.gram, wanted.gram + n))
        inner = cut(grams, symbols.text, wanted.k, wanted.gram).inner.any()
        at = np.flatnonzero(grams == grams[:wanted.k - wanted.gram + 1].min())
        found.append(int(at[0]) if len(at) == 1 and not inner else None)
    return found


def match_anywhere(routes: list[list[Body]], wanted: Passages) -> list[list[Cover]]:
    """For each segment, the ranges that stand in any other place too."""
    found: list[list[Cover]] = []
    for bodies in routes:
        contents = [b.content for b in bodies]
        anchors = _anchors(contents, wanted)
        if None in anchors:
            strings = [list(c) for c in contents]
            widths = [[1] * len(c) for c in contents]
        else:
            cuts = sorted(_agreement([c[a:] for c, a in zip(contents, anchors)])
                          | {-n for n in _agreement([c[:a][::-1] for c, a in zip(contents, anchors)])} | {0})
            known: dict[tuple[int, bytes], int] = {}
            strings, widths = [], []
            for content, anchor in zip(contents, anchors):
                own = [c + anchor for c in cuts[bisect_right(cuts, -anchor):bisect_left(cuts, len(content) - anchor)]]
                edges = [0, *own, len(content)]
                parts = [(a - anchor, content[a:b]) for a, b in zip(edges, edges[1:])]
                strings.append([known.setdefault(p, len(known)) for p in parts])
                widths.append([len(p[1]) for p in parts])
        for body, ranges in zip(bodies, shared_prefixes(strings, widths, wanted.k)):
            whole = [(0, len(body.content))] if body.places > 1 else ranges
            found.append([Cover(low, high, None) for low, high in whole])
    return found


def without_repeated_strings(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Every document without the strings of ``least_bytes`` bytes or more that also start anywhere
    else, in the same document or another; see ``passages.trim`` for the columns."""
    return trim(docs, Passages(least_bytes, max(1, min(GRAM_BYTES, least_bytes // 2)), "bytes", False, match_anywhere))
