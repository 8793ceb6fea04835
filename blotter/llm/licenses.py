"""Detect license notices with ordered signature rules.

All work is done by Spark's own expressions on each row in place: no shuffle, no Python. Most
texts hold no word that a notice could do without and are only counted. For the others, a rule's
expression runs only when its keyword is among the text's words. Where detections overlap, one
that lies within another of the same or a stronger kind is dropped, so "Apache License, Version
2.0" is not also reported as an Apache license of unknown version.

Texts are compared as words: lower-case letters, digits and everything beyond ASCII, in which A-Z
count as lower case and all other characters separate. A rule is written with single spaces
between words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licenses: label, a word every mention contains, and how the name is written.
NAMES = (
    ("mit", "mit", "mit licen[cs]e"),
    ("mit-0", "attribution", "mit no attribution(?: licen[cs]e)?"),
    ("apache-1.0", "apache", "apache(?: software)? licen[cs]e(?: version| v)? 1 0"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version| v)? 1 1"),
    ("apache-2", "apache", "apache(?: software)? licen[cs]e(?: version| v)? (?:2|v2)(?: 0)?"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e(?: version| v)? (?:3|v3)(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? (?:2|v2) 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? (?:3|v3)(?: 0)?"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public licen[cs]e"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("gpl-1.0", "general", "(?:gnu )?general public licen[cs]e(?: version| v)? (?:1|v1)(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public licen[cs]e(?: version| v)? (?:2|v2)(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public licen[cs]e(?: version| v)? (?:3|v3)(?: 0)?"),
    ("gpl", "gnu", "gnu general public licen[cs]e"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e(?: version 1 [123])?"),
    ("bsd-2-clause", "bsd", "(?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("boost-1.0", "boost", "boost software licen[cs]e(?: version 1 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e(?: version| v)? (?:2|v2)(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e(?: version| v)? 1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e(?: version| v)? (?:2|v2)(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version| v)?(?: 1 2)?"),
    ("cddl", "distribution", "common development and distribution licen[cs]e(?: version 1 [01])?"),
    ("cpl-1.0", "common", "common public licen[cs]e(?: version 1 0)?"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e(?: version)? 2 0"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("psf", "python", "python software foundation licen[cs]e(?: version 2)?"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("php-3.0", "php", "php licen[cs]e(?: version 3 01?)?"),
    ("perl", "perl", "same terms as perl(?: itself)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("ofl-1.1", "font", "(?:sil )?open font licen[cs]e(?: version 1 1)?"),
    ("odbl", "database", "open (?:data commons open )?database licen[cs]e"),
    ("odc-by", "attribution", "open data commons attribution licen[cs]e"),
    ("ogl-uk", "government", "open government licen[cs]e(?: v3 0)?"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "reciprocal", "microsoft reciprocal licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", "beer ware licen[cs]e"),
    ("bsl-1.1", "business", "business source licen[cs]e(?: version| v)?(?: 1 1)?"),
    ("sspl", "server", "server side public licen[cs]e(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e(?: version| v)?(?: 2 0)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nd", "cc by nc nd(?: [234] [05])?"),
    ("cc-by-nc-sa", "sa", "cc by nc sa(?: [234] [05])?"),
    ("cc-by-nc", "nc", "cc by nc(?: [234] [05])?"),
    ("cc-by-nd", "nd", "cc by nd(?: [234] [05])?"),
    ("cc-by-sa", "sa", "cc by sa(?: [234] [05])?"),
    ("cc-by", "cc", "cc by(?: [234] [05])?"),
    ("cc-by-nc-nd", "noderivatives", "creative commons attribution non ?commercial noderivatives"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
)

# Ways to mention a license, from the surest to the weakest, with the score each gives.
FORMS = (
    ("(?:licen[cs]ed|released|distributed|available|provided|published|shared) under "
     "(?:(?:the|a) )?(?:terms of (?:the )?)?{name}", 0.95),
    ("under (?:(?:the|a) )?(?:terms of (?:the )?)?{name}", 0.9),
    ("{name}", 0.7),
)

# Notices that don't name their license, or aren't one: label, keyword, words, kind (0 strongest).
NOTICES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 0),
    ("isc", "modify", "permission to use copy modify and or distribute this software for any purpose", 0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 0),
    ("zlib", "altered", "altered source versions must be plainly marked as such", 0),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 0),
    ("gpl", "gpl", "gpl(?: v?[123])?", 2),
    ("lgpl", "lgpl", "lgpl(?: v?[23](?: 1)?)?", 2),
    ("agpl", "agpl", "agpl(?: v?3)?", 2),
    ("public-domain", "domain", "(?:released (?:in)?to|in) the public domain", 1),
    ("proprietary", "reserved", "all rights reserved", 1),
    ("proprietary", "confidential", "proprietary and confidential", 1),
    ("no-redistribution", "redistribute", "(?:may|do) not (?:copy or )?redistribute", 1),
)

# Every notice holds one of these. Searched in the raw text, whatever the case of A-Z.
GATE = ("licen", "cc", "creative", "spdx", "gpl", "public", "reserved", "hereby", "permission",
        "redistribut", "unencumbered", "altered", "confidential", "wtfpl", "perl", "bsd", "attribution")

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


class Rule(NamedTuple):
    """``kind`` orders rules, strongest first; ``pattern`` is applied to text as ``_spaced`` gives it."""

    label: str
    keyword: str
    pattern: str
    kind: int
    score: float


def _pattern(words: str) -> str:
    """A rule's expression for text in which every word has a space of its own on both sides."""
    return " " + words.replace(" ", "  ").replace("  ?", "(?:  )?") + " "


def rules() -> list[Rule]:
    """All signature rules: a tag and every form for every name, and the other notices."""
    tags = {label: keyword for label, keyword, _ in reversed(NAMES)}
    found = [Rule(label, "spdx", _pattern("spdx license identifier " + label.replace("-", " ").replace(".", " ")), 0, 1.0)
             for label in tags]
    found += [Rule(label, keyword, _pattern(form.format(name=name)), kind, score)
              for label, keyword, name in NAMES for kind, (form, score) in enumerate(FORMS)]
    found += [Rule(label, keyword, _pattern(words), kind, FORMS[kind][1]) for label, keyword, words, kind in NOTICES]
    return found


def _words_in(spaced: Column) -> Column:
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("int")


def _places(text: Column, pattern: Column) -> Column:
    """First word and end of every match of ``pattern``, as ``array<struct<start, end>>``."""
    between, matched = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        first = done["at"] + _words_in(pair["0"])
        end = first + _words_in(pair["1"])
        return F.struct(end.alias("at"), F.array_append(done["found"], F.struct(first.alias("start"), end.alias("end"))).alias("found"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matched)).alias("0"), matched.alias("1"))
    return F.aggregate(pairs, start, step, lambda done: done["found"])


def _literal(values: list[Rule]) -> Column:
    return F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                              F.lit(r.pattern).alias("pattern"), F.lit(r.kind).alias("kind"),
                              F.lit(r.score).alias("score")) for r in values])


def _with_spans(text: Column, chosen: Column) -> Column:
    """All detections of the rules in ``chosen``, by start, longest and strongest first."""
    spans = F.flatten(F.transform(chosen, lambda r: F.transform(
        _places(text, r["pattern"]),
        lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), r["kind"].alias("kind"),
                           r["label"].alias("label"), r["score"].alias("score")))))
    return F.array_sort(spans)


def _resolved(spans: Column) -> Column:
    """Labels and best score of the detections that no other one covers.

    Going by start, a detection is covered if one before it, of the same or a stronger kind,
    reaches as far.
    """
    kinds = range(len(FORMS))
    start = F.struct(F.array(*[F.lit(-1)] * len(kinds)).alias("reach"),
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(done: Column, span: Column) -> Column:
        end = -span["back"]
        covered = F.exists(F.slice(done["reach"], F.lit(1), span["kind"] + 1), lambda r: r >= end)
        reach = F.array(*[F.when(span["kind"] == k, F.greatest(done["reach"][k], end)).otherwise(done["reach"][k])
                          for k in kinds])
        return F.struct(
            reach.alias("reach"),
            F.when(covered, done["labels"]).otherwise(F.array_union(done["labels"], F.array(span["label"]))).alias("labels"),
            F.when(covered, done["score"]).otherwise(F.greatest(done["score"], span["score"])).alias("score"))

    return F.aggregate(spans, start, step)


def scan_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words, n_base, first_word, last_word, base_labels, labels, score`` to each document.

    Returns ``row`` (the whole input row) beside them. ``n_base`` counts the places of the base
    phrases, ``first_word`` and ``last_word`` are their smallest and largest start, null if there is
    none. ``labels`` holds the base labels and those of all rules' detections that stay. A null
    text counts as empty; other columns pass through in ``row``.
    """
    signatures = rules() if signatures is None else signatures
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    gated = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.regexp_count(text, F.lit(_WORD + "+")).cast("bigint").alias("n_words"),
        F.when(text.rlike("(?i)" + "|".join(GATE)),
               F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(_WORD + "+"), F.lit(0))).alias("words"))
    spaced = gated.withColumn("spaced", F.when(
        F.col("words").isNotNull(), F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))))
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in signatures})])
    chosen = spaced.withColumn("present", F.array_intersect("words", keywords)).withColumn(
        "chosen", F.when(F.size("present") > 0,
                         F.filter(_literal(signatures), lambda r: F.array_contains(F.col("present"), r["keyword"]))))
    base = F.array(*[F.struct(F.lit(_pattern(p)).alias("pattern"), F.lit(label).alias("label"))
                     for p, label in BASE_PHRASES.items()])
    found = chosen.select(
        "row", "n_words",
        F.flatten(F.transform(F.when(F.col("spaced").isNotNull(), base), lambda b: F.transform(
            _places(F.col("spaced"), b["pattern"]), lambda p: F.struct(p["start"].alias("start"), b["label"].alias("label"))))).alias("base"),
        _resolved(_with_spans(F.col("spaced"), F.col("chosen"))).alias("detected"))
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.array_distinct(F.col("base.label")), none)
    return found.select(
        "row", "n_words", F.greatest(F.size("base"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, F.coalesce("detected.labels", none))), ",").alias("labels"),
        F.greatest(F.coalesce("detected.score", F.lit(0.0)), F.when(F.size("base") > 0, 0.9).otherwise(0.0)).alias("score"))
