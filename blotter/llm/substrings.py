"""Remove word passages that an earlier document already has, found with suffix automata.

The reference is the collection itself, cut into shards by content rather than copied to every
executor: a shard holds the passages that can match each other, so each document is streamed
through the few automata that concern it, however large the collection is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.llm.passages import Body, Cover, Passages, trim
from blotter.llm.suffixes import SuffixAutomaton

LEAST_WORDS = 13
GRAM_WORDS = 4


def match_earlier(routes: list[list[Body]], wanted: Passages) -> list[list[Cover]]:
    """For each segment, its windows with the first document that has them.

    All segments of a shard go into one automaton, earliest document first. Each is then streamed
    through it; a match of at least ``wanted.k`` words counts as shared after its first document.
    """
    segments = [(body.first, body.content.split(b" ")) for bodies in routes for body in bodies]
    automaton = SuffixAutomaton()
    for first, words in sorted(segments, key=lambda s: s[0]):
        automaton.add(words, first)
    found = []
    for _, words in segments:
        covers: list[Cover] = []
        for low, first in enumerate(automaton.first_documents(words, wanted.k)):
            if covers and covers[-1].after == first:
                covers[-1] = covers[-1]._replace(high=low + wanted.k)
            else:
                covers.append(Cover(low, low + wanted.k, first))
        found.append(covers)
    return found


def without_earlier_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document without the passages of ``least_words`` words or more that a document with a
    smaller doc_id has too; see ``passages.trim`` for the columns."""
    return trim(docs, Passages(least_words, min(GRAM_WORDS, least_words), "words", True, match_earlier))
