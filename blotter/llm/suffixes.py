"""A suffix automaton and a suffix array for the small collections one task holds."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Automaton over many word sequences that knows which document had each sequence first.

    Sequences must be added in ascending order of their document. Every state stands for the
    sequences that end in the same places; ``first`` is the earliest document they are in.
    """

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first: list[int] = [0]

    def _state(self, length: int, edges: dict[Hashable, int], link: int, first: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.first.append(first)
        return len(self.link) - 1

    def _split(self, at: int, word: Hashable, target: int) -> int:
        """The state for what ``at`` reads with ``word``, taken out of ``target`` if that holds more."""
        if self.length[target] == self.length[at] + 1:
            return target
        shorter = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target], self.first[target])
        self.link[target] = shorter
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def add(self, words: Sequence[Hashable], document: int) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new = self._state(self.length[last] + 1, {}, 0, document)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word, self.next[at][word])
            last = new

    def first_documents(self, words: Sequence[Hashable], k: int) -> list[int]:
        """For every ``k`` consecutive words of an added sequence, the first document with them.

        Streams the words through the automaton and keeps the matched length at ``k`` by stepping
        to the state of the shorter suffix whenever that is still long enough.
        """
        at, out = 0, []
        for n, word in enumerate(words, 1):
            at = self.next[at][word]
            while self.length[self.link[at]] >= k:
                at = self.link[at]
            if n >= k:
                out.append(self.first[at])
        return out


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start of every suffix of ``text`` (values from 1 on), smallest suffix first.

    Linear grouping construction. The first phase sorts suffixes into groups by their longest
    Lyndon prefix. Groups are taken from the largest down. Each member points to the nearest
    earlier suffix in a smaller group, and that suffix's prefix grows by the group's for every
    pointer it gets, which moves it into a larger group of its own. The second phase goes through
    the order from the start: each suffix settles those whose Lyndon prefix ends where it begins,
    at the next free place of their group. Nothing is renamed or sorted again.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    begin = [0] * n
    size = [0] * (n + 1)
    for at, s in enumerate(order):
        place[s] = at
        begin[s] = begin[order[at - 1]] if at and text[order[at - 1]] == text[s] else at
        size[begin[s]] += 1
    previous = [-1] * n
    end = n
    while end > 0:
        start = begin[order[end - 1]]
        members = sorted(order[start:end])
        pointers: dict[int, int] = {}
        for s in members:
            at = s - 1
            while at >= 0 and begin[at] > start:
                at = previous[at]
            if at >= 0 and begin[at] == start:
                at = previous[at]
            previous[s] = at
            if at >= 0:
                pointers[at] = pointers.get(at, 0) + 1
        by_count: dict[int, list[int]] = {}
        for s, count in pointers.items():
            by_count.setdefault(count, []).append(s)
        for count in sorted(by_count, reverse=True):
            # Move to the end of the group's free part, then cut that part off as a new group.
            moved: dict[int, list[int]] = {}
            for s in by_count[count]:
                moved.setdefault(begin[s], []).append(s)
            for old, found in moved.items():
                free = old + size[old]
                for s in found:
                    free -= 1
                    other = order[free]
                    order[place[s]], order[free] = other, s
                    place[other], place[s] = place[s], free
                if free > old:
                    size[old] -= len(found)
                    size[free] = len(found)
                    for s in found:
                        begin[s] = free
        end = start
    result = [-1] * n
    settled = [False] * n
    free_at = list(range(n + 1))
    for at in range(-1, n):
        s = (n if at < 0 else result[at]) - 1
        while s >= 0 and not settled[s]:
            group = begin[s]
            result[free_at[group]] = s
            free_at[group] += 1
            settled[s] = True
            s = previous[s]
    return result
