"""Licence notices in texts, by a positional index of rare licence words.

Document frequencies over all texts give each word of the licence templates its weight. In
each text, the places of the rarest words of every template's mandatory phrase are looked up
and intersected by relative position; where they meet, the whole phrase is verified and the
template's heaviest words are weighed. Standard wordings need no weighing: each is tried where
its heaviest word stands. Everything runs in built-in functions, row by row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ascii_lower, without

#: Separators between words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Heaviest words that weigh a template beside its phrase, and words of its phrase whose places are looked up.
RARE_WORDS = 5
OWN_PHRASES = "array<struct<label:string,at:int,words:array<string>,then:array<string>>>"
ANCHORS = 2
#: Share of a template's indexed weight that has to be in place.
ENOUGH = 0.7


@dataclass(frozen=True)
class Template:
    """Opening words of a licence notice, and the phrase in it that must stand whole."""

    label: str
    text: str
    phrase: str


@dataclass(frozen=True)
class Phrase:
    """Words that tell a licence on their own, and the words that may follow them (any if empty)."""

    label: str
    text: str
    then: tuple[str, ...] = ()


#: Phrases that name a licence wherever they stand.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)

#: Usual notices and grants.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
)


def _phrases(label: str, *phrases: str, then: tuple[str, ...] = ()) -> tuple[Phrase, ...]:
    return tuple(Phrase(label, p, then) for p in phrases)


def _gpl(version: str) -> tuple[Phrase, ...]:
    name = "gnu general public license"
    return _phrases(
        f"gpl-{version}.0", f"{name} as published by the free software foundation either version {version}", f"{name} version {version}",
        f"{name} v{version}", f"{name} v {version}", f"version {version} of the {name}", f"spdx license identifier gpl {version} 0")


def _creative_commons(terms: str, *names: str) -> tuple[Phrase, ...]:
    """A Creative Commons licence by its short name, its address and its full names, in any version."""
    return _phrases(
        f"cc-{terms.replace(' ', '-')}", f"cc {terms}", f"creativecommons org licenses {terms}", *(f"creative commons {n}" for n in names),
        then=("1", "2", "3", "4"))


#: Standard notices, names and identifiers.
PHRASES = (
    *_phrases("mit", "spdx license identifier mit", "spdx license identifier apache 2 0 or mit"),
    *_phrases("apache-2.0", "apache license 2 0", "spdx license identifier apache 2 0", "spdx license identifier mit or apache 2 0"),
    *_gpl("2"),
    *_gpl("3"),
    *_phrases("lgpl", "gnu library general public license", "spdx license identifier lgpl"),
    *_phrases("agpl", "spdx license identifier agpl"),
    *_phrases("mpl-2.0", "mozilla public license version 2 0", "mozilla public license 2 0", "spdx license identifier mpl 2 0"),
    *_phrases("bsd", "spdx license identifier bsd"),
    *_phrases("isc", "with or without fee is hereby granted provided that the above copyright notice", "spdx license identifier isc"),
    *_phrases("unlicense", "free and unencumbered software released into the public domain", "spdx license identifier unlicense"),
    *_phrases("bsl-1.0", "boost software license version 1 0", "spdx license identifier bsl 1 0"),
    *_phrases("epl", "eclipse public license", "spdx license identifier epl"),
    *_phrases("cc0", "cc0 1 0", "creativecommons org publicdomain zero"),
    *_creative_commons("by", "attribution"),
    *_creative_commons("by sa", "attribution sharealike", "attribution share alike"),
    *_creative_commons("by nc", "attribution noncommercial"),
    *_creative_commons("by nd", "attribution noderivatives", "attribution noderivs"),
    *_creative_commons("by nc sa", "attribution noncommercial sharealike", "attribution noncommercial share alike"),
    *_creative_commons("by nc nd", "attribution noncommercial noderivatives", "attribution noncommercial noderivs"),
)


@dataclass(frozen=True)
class Posting:
    """A word of a template; positions count from its phrase, so that an offset is where the phrase starts."""

    word: str
    position: int
    weight: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of the vocabulary over all rows of ``words``, one array of words each."""
    present = F.array_append(F.array_intersect(words.columns[0], _strings(vocabulary)), "")
    # One row per template word, and one for the number of documents.
    found = {r.word: r["count"] for r in words.select(F.explode(present).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((found.get("", 0) + 2) / (found.get(w, 0) + 1)) for w in vocabulary}


def _postings(template: Template, weights: dict[str, float]) -> tuple[list[Posting], list[Posting]]:
    """The words that weigh a template (its heaviest and its phrase), and those of its phrase, heaviest first."""
    words, phrase = template.text.split(), template.phrase.split()
    first = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    ranked = sorted((Posting(w, i - first, weights[w]) for i, w in enumerate(words)), key=lambda p: (-p.weight, p.position))
    mandatory = [p for p in ranked if 0 <= p.position < len(phrase)]
    return mandatory + [p for p in ranked[:RARE_WORDS] if p not in mandatory], mandatory


def _found(template: Template, is_name: bool, heavy: list[Posting], phrase: list[Posting]) -> Column:
    """Where a template stands in a text: its label, the start of its phrase and the weight in place."""
    def starts(anchor: Posting) -> Column:
        own = F.filter("_places", lambda p: p["word"] == anchor.word)
        return F.transform(own, lambda p: p["at"] - anchor.position)

    start = reduce(F.array_intersect, map(starts, phrase[:ANCHORS]))
    words = template.phrase.split()
    whole = F.filter(start, lambda s: (s >= 0) & (F.slice("_words", s + 1, len(words)) == _strings(words)))
    full = sum(p.weight for p in heavy) or 1.0

    def match(s: Column) -> Column:
        share = sum((F.when(F.get("_words", s + p.position) == p.word, p.weight / full).otherwise(0.0) for p in heavy), F.lit(0.0))
        return F.struct(F.lit(template.label).alias("label"), F.lit(is_name).alias("name"), s.alias("start"), share.alias("share"))

    return F.filter(F.transform(whole, match), lambda m: m["name"] | (m["share"] >= ENOUGH))


def _told(phrases: tuple[Phrase, ...], weights: dict[str, float]) -> tuple[Column, set[str]]:
    """Where phrases stand in a text, tried at the places of their heaviest words, and those words."""
    by_word = defaultdict(list)
    for p in phrases:
        words = p.text.split()
        at = max(range(len(words)), key=lambda i: weights[words[i]])
        by_word[words[at]].append(F.struct(
            F.lit(p.label).alias("label"), F.lit(at).alias("at"), _strings(words).alias("words"), _strings(list(p.then)).cast("array<string>").alias("then")))
    table = F.create_map(*(x for word, own in by_word.items() for x in (F.lit(word), F.array(*own))))

    def at_place(place: Column) -> Column:
        start = lambda p: place["at"] - p["at"]
        follows = lambda p: (F.size(p["then"]) == 0) | F.coalesce(F.array_contains(p["then"], F.get("_words", start(p) + F.size(p["words"]))), F.lit(False))
        whole = lambda p: (start(p) >= 0) & (F.slice("_words", start(p) + 1, F.size(p["words"])) == p["words"]) & follows(p)
        own = F.filter(F.coalesce(F.try_element_at(table, place["word"]), F.array().cast(OWN_PHRASES)), whole)
        return F.transform(own, lambda p: F.struct(p["label"].alias("label"), F.lit(False).alias("name"), start(p).alias("start"), F.lit(1.0).alias("share")))

    return F.flatten(F.transform("_places", at_place)), set(by_word)


def find_licences(docs: DataFrame, text_col: str = "text", notices: tuple[Template, ...] = NOTICES, phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """Every row of ``docs`` with the licences that its text names or grants.

    Adds ``n_words``; ``n_base``, the places where a licence is named, with the first and last of
    them (``first_word``, ``last_word``, counted in words from 0, null if there is none);
    ``base_labels`` from those names; ``labels``, which adds the notices found; and ``score``, the
    largest share of a template's weight in place. Label lists are distinct, sorted and
    comma-joined. Null and empty texts have no words. Input columns with the names of added
    ones, or of the working columns ``_words``, ``_places`` and ``_found``, are replaced. The
    texts are read twice, once for the weights; rows are neither shuffled nor joined.
    """
    templates = NAMES + tuple(notices)
    vocabulary = sorted({w for t in (*templates, *phrases) for w in t.text.split()})
    weights = word_weights(docs.select(_words(F.col(text_col)).alias("words")), vocabulary)
    postings = [_postings(t, weights) for t in templates]
    told, told_by = _told(phrases, weights) if phrases else (None, set())
    anchors = sorted({a.word for _, phrase in postings for a in phrase[:ANCHORS]} | told_by)

    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    work = ["_words", "_places", "_found"]
    place = lambda word, i: F.when(word.isin(anchors), F.struct(word.alias("word"), i.alias("at")))
    indexed = F.when(F.arrays_overlap("_words", _strings(anchors)), F.array_compact(F.transform("_words", place)))
    found = F.concat(*[_found(t, i < len(NAMES), *postings[i]) for i, t in enumerate(templates)], *[told] * bool(phrases))
    names = F.transform(F.filter("_found", lambda m: m["name"]), lambda m: m["start"].cast("long"))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    return (
        without(docs, [c for c in added + work if c != text_col])
        .withColumn("_words", _words(F.col(text_col)))
        .withColumn("_places", indexed)
        .withColumn("_found", F.when(F.col("_places").isNotNull(), found))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_base": F.coalesce(F.size(names), F.lit(0)).cast("long"),
            "first_word": F.array_min(names),
            "last_word": F.array_max(names),
            "base_labels": joined(F.transform(F.filter("_found", lambda m: m["name"]), lambda m: m["label"])),
            "labels": joined(F.transform("_found", lambda m: m["label"])),
            "score": F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("_found", lambda m: m["share"])), F.lit(0.0))),
        })
        .drop(*work)
    )


#: One row per document with the places where a licence is named.
LICENCE_NAMES_SQL = r"""
with d as (
    select doc_id, ' ' || array_to_string(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), ' ') || ' ' as t
    from documents
), w as (
    select doc_id, string_split(trim(t, ' '), ' ') as w, t from d
)
select doc_id, case when trim(t, ' ') = '' then 0 else len(w) end as n_words,
       len(list_filter(range(len(w)), lambda i: w[i + 1:i + 2] in (['mit', 'license'], ['apache', 'license'])
                       or w[i + 1:i + 3] = ['general', 'public', 'license'])) as n_base
from w
"""
