"""License scanning as an exact set-similarity join.

Licence notices are templates.  A text block matches a notice when it holds at
least a given share of the notice's distinct words; a short phrase must stand
word for word.  Words are ordered by how often the whole corpus uses them.  A
block that reaches the share must hold one of a template's rarest words, its
prefix, so only places around those few words are ever compared.

The templates are fixed by the caller, so their words can be sent to every
task; the documents never move.  All steps are DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table, text_or_empty

#: Characters that end a word: every ASCII character but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence where they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening words of well-known notices, found also when a few words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8


def normalised_words(text: Column) -> Column:
    """Words of the text with A-Z in lower case; the first or last may be empty.

    The Kelvin sign and the dotted capital I are the only other characters
    whose lower case holds an ASCII letter, so they are set aside first.
    """
    aside = F.replace(F.replace(text, F.lit("K"), F.lit("é")), F.lit("İ"), F.lit("é"))
    return F.split(F.lower(aside), BREAKS)


def word_frequencies(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Occurrences in the whole corpus of each vocabulary word (a few rows, one per word)."""
    counted = (words.select(F.explode("_words").alias("word"))
               .where(F.col("word").isin(list(vocabulary))).groupBy("word").count())
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted.collect()}


def prefix_index(phrases: Mapping[str, str], notices: Mapping[str, str], frequency: Mapping[str, int],
                 containment: float) -> list[tuple]:
    """Rows (token, earlier, offset, words, needed, reach, label, phrase) of the rarest template words.

    ``earlier`` holds the template words that are rarer than the token.  A
    phrase is indexed by its rarest word alone, once per place of that word.
    """
    rows = []
    for template, label in notices.items():
        words = template.split()
        tokens = sorted(set(words), key=lambda w: (frequency[w], w))
        needed = math.ceil(containment * len(tokens))
        rows += [(token, tokens[:k], 0, tokens, needed, len(words), label, False)
                 for k, token in enumerate(tokens[:len(tokens) - needed + 1])]
    for phrase, label in phrases.items():
        words = phrase.split()
        rarest = min(words, key=lambda w: (frequency[w], w))
        rows += [(rarest, [], k, words, len(words), len(words), label, True)
                 for k, word in enumerate(words) if word == rarest]
    return rows


#: What the index holds for a token.
ENTRY_FIELDS = (("earlier", "array<string>"), ("offset", "int"), ("template", "array<string>"),
                ("needed", "int"), ("reach", "int"), ("label", "string"), ("phrase", "boolean"))


def once_per_block(matches: Column) -> Column:
    """``matches`` with one notice per label and block, at its first rare word and with its best score.

    Notices come in the order of their places.  One that starts within ``reach``
    words of a kept one of the same label is the same block.
    """
    def step(kept: Column, m: Column) -> Column:
        same = lambda k: ~m["phrase"] & ~k["phrase"] & (k["label"] == m["label"]) & (m["start"] - k["start"] < m["reach"])
        better = F.transform(kept, lambda k: F.when(same(k) & (k["score"] < m["score"]), k.withField("score", m["score"])).otherwise(k))
        return F.when(F.exists(kept, same), better).otherwise(F.array_append(kept, m))

    kept = F.aggregate(matches, F.filter(matches, lambda m: F.lit(False)), step)
    return F.transform(kept, lambda m: F.struct(*[m[c].alias(c) for c in ("start", "label", "phrase", "score")]))


def license_matches(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                    notices: Mapping[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``n_words`` and ``license_matches``.

    ``license_matches`` is an array of (start, label, phrase, score): for a
    phrase the number of its first word, for a notice the number of the first
    rare word around which its block was found.  Words count from 0.  A null or
    empty text has no words and no matches; repeated rows each get their own.
    """
    docs = docs.drop("n_words", "license_matches")
    words = docs.withColumn("_words", normalised_words(text_or_empty()))
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.split()})
    rows = prefix_index(phrases, notices, word_frequencies(words, vocabulary), containment)
    by_token: dict[str, list[tuple]] = {}
    for row in rows:
        by_token.setdefault(row[0], []).append(row[1:])
    entry = "struct<" + ",".join(f"{name}:{kind}" for name, kind in ENTRY_FIELDS) + ">"
    literal = lambda v: F.array(*map(F.lit, v)).cast("array<string>") if isinstance(v, list) else F.lit(v)
    index = F.create_map(*[c for token, entries in by_token.items() for c in (
        F.lit(token), F.array(*[F.struct(*[literal(v).alias(n) for v, (n, _) in zip(e, ENTRY_FIELDS)]).cast(entry)
                                for e in entries]))])
    rare = list(by_token)
    first = F.when(F.col("_words")[0] == "", 1).otherwise(0)
    last = F.when(F.element_at("_words", -1) == "", 1).otherwise(0)

    def matches_at(place: Column) -> Column:
        """Matches of the templates indexed by the word at array position ``place``."""
        def verify(t: Column) -> Column:
            low = F.when(t["phrase"], place - t["offset"]).otherwise(F.greatest(place - t["reach"] + 1, F.lit(0)))
            high = F.when(t["phrase"], low + t["reach"]).otherwise(place + t["reach"])
            block = F.when(low >= 0, F.slice("_words", low + 1, high - low))
            shared = F.size(F.array_intersect(t["template"], block))
            found = F.when(t["phrase"], block == t["template"]).otherwise(
                # Every rare word is tried, for the window of a rarer one may hold only a part of the notice.
                (F.size(t["template"]) - F.size(t["earlier"]) >= t["needed"])
                & (F.size(F.array_distinct(block)) >= t["needed"])
                & (shared >= t["needed"]))
            start = F.when(t["phrase"], low).otherwise(place) - first
            return F.when(found, F.struct(start.cast("bigint").alias("start"), t["label"].alias("label"),
                                          t["phrase"].alias("phrase"), (shared / F.size(F.array_distinct(t["template"]))).alias("score"),
                                          t["reach"].alias("reach")))

        return F.array_compact(F.transform(F.element_at(index, F.element_at("_words", place + 1)), verify))

    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    matches = F.when(F.exists("_words", lambda w: w.isin(rare)), once_per_block(F.flatten(F.transform(places, matches_at))))
    return words.select(*docs.columns, (F.size("_words") - F.when(F.size("_words") > 1, first + last).otherwise(first))
                        .cast("bigint").alias("n_words"),
                        F.coalesce(matches, F.array()).alias("license_matches"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the exact phrases and the best score."""
    found = license_matches(read_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.transform(F.filter("license_matches", lambda m: m["phrase"]), lambda m: m["start"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.filter("license_matches", lambda m: m["phrase"])).alias("base_labels"),
        labels(F.col("license_matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("license_matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
