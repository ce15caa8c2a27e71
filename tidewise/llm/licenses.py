"""Licence scan with a positional index of rare words.

Each licence notice is known by its words and their places.  The index maps the
rarest words of each notice's key phrase, measured over all texts, to the notice and
their places in it.  Every such word that stands in a text says where the notice
would begin; where all rare words of a notice name the same beginning, its other
words are compared at their places.  A notice counts as found when enough of
its words agree and its key phrase stands in full.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import load, once

#: Short phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of common licences: label, words, and the key phrase that must stand in full.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license", "gnu general public license as published by the free software foundation version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license", "gnu general public license as published by the free software foundation version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2"),
    ("mpl-2", "mozilla public license v 2 0", "mozilla public license v 2"),
    ("mpl-2", "mozilla public license 2 0", "mozilla public license 2"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by", "cc by 4 0", "cc by 4 0"),
]

#: Words of standard licence identifiers, which follow "SPDX-License-Identifier:", and their labels.
IDENTIFIERS = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "gpl 3 0": "gpl-3",
    "gpl 2 0": "gpl-2",
    "lgpl 3 0": "lgpl",
    "lgpl 2 1": "lgpl",
    "lgpl 2 0": "lgpl",
    "agpl 3 0": "agpl-3",
    "bsd 3 clause": "bsd",
    "bsd 2 clause": "bsd",
    "mpl 2 0": "mpl-2",
    "isc": "isc",
    "unlicense": "unlicense",
}

#: Share of a notice's words that must stand at their places.
AGREEMENT = 0.7
#: Words of a key phrase that are looked up.
RARE_WORDS = 2

#: Words, once A-Z are lower-cased, are runs of 0-9, a-z and all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same in a text as it is written.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def texts_with(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """The number of texts that hold each of a few given words."""
    known = F.array(*map(F.lit, words))
    found = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word")).groupBy("word").count()
    return dict.fromkeys(words, 0) | {row["word"]: row["count"] for row in found.collect()}


def place_in(notice: list[str], phrase: list[str]) -> int:
    return next(k for k in range(len(notice)) if notice[k : k + len(phrase)] == phrase)


def rare_places(notice: list[str], key: list[str], texts: dict[str, int]) -> list[int]:
    """Places in a notice of the rarest words of its key phrase, the rarest first."""
    first = place_in(notice, key)
    places = sorted(range(first, first + len(key)), key=lambda k: (texts[notice[k]], notice[k], k))
    return (places * RARE_WORDS)[:RARE_WORDS]  # a short phrase gives a word twice


def postings(notices: list[list[str]], places: list[int], longest: int) -> Column:
    """A map from each word at ``places`` to where its notices would begin if it stood first in a text.

    A beginning is one number: that of the notice in the upper 32 bits, and the
    place plus ``longest`` in the lower ones, as a text can hold a notice without its first words.
    """
    found: dict[str, list[int]] = {}
    for k, (notice, place) in enumerate(zip(notices, places)):
        found.setdefault(notice[place], []).append((k << 32) + longest - place)
    return F.create_map(*chain.from_iterable((F.lit(w), F.array(*(F.lit(x).cast("long") for x in own))) for w, own in found.items()))


def license_notices(docs: DataFrame) -> DataFrame:
    """The licences that each document names.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places of :data:`PHRASES`), ``first_word`` and
    ``last_word`` (the first word of the first and last such place, from 0; else
    null), ``base_labels`` and ``labels`` (those of the phrases, and with those of
    :data:`NOTICES`; sorted, joined by commas, empty if none) and ``score``, the best
    agreement among the notices and phrases found (0 if none).
    """
    index = [(label, text, text, 1.0) for text, label in PHRASES.items()]
    index += [(label, text, key, AGREEMENT) for label, text, key in NOTICES]
    index += [(label, *[f"spdx license identifier {name}"] * 2, 1.0) for name, label in IDENTIFIERS.items()]
    notices, keys = [text.split() for _, text, _, _ in index], [key.split() for _, _, key, _ in index]
    texts = texts_with(docs, sorted({w for key in keys for w in key}))
    places = [rare_places(notice, key, texts) for notice, key in zip(notices, keys)]
    longest = max(map(len, notices))
    rarest = sorted({notice[own[0]] for notice, own in zip(notices, places)})
    looked_up = sorted({notice[k] for notice, own in zip(notices, places) for k in own})
    edge = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
    named = F.col("text").rlike(f"(?i)(?<!{edge})(?:{'|'.join(rarest)})(?!{edge})")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_count(text, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
        F.when(named, words_of(text)).alias("words"),
    )
    # Each step is a column of its own, so that the next one does not compute it again.
    standing = F.filter(F.transform("words", lambda w, k: F.struct(k.alias("at"), w.alias("word"))), lambda x: x["word"].isin(looked_up))
    rows = once(rows, "standing", standing)

    def beginnings(rank: int) -> Column:
        """All beginnings that the words of one rank name."""
        posted = postings(notices, [own[rank] for own in places], longest)
        named = F.filter(F.transform("standing", lambda x: F.struct(x["at"].alias("at"), F.try_element_at(posted, x["word"]).alias("own"))), lambda x: x["own"].isNotNull())
        return F.flatten(F.transform(named, lambda x: F.transform(x["own"], lambda begin: begin + x["at"])))

    agreed = beginnings(0)
    for rank in range(1, RARE_WORDS):
        agreed = F.array_intersect(agreed, beginnings(rank))
    rows = once(rows, "agreed", agreed)

    known = F.array(*(
        F.struct(
            F.lit(label).alias("label"), F.lit(k < len(PHRASES)).alias("base"), F.lit(least).alias("least"),
            F.array(*map(F.lit, notice)).alias("words"), F.lit(place_in(notice, key) + 1).alias("key"), F.lit(len(key)).alias("key_words"),
        )
        for k, ((label, _, _, least), notice, key) in enumerate(zip(index, notices, keys))
    ))

    def compared(begin: Column) -> Column:
        """A notice and, for each of its words, whether it stands at its place."""
        at = (begin.bitwiseAND(F.lit(2**32 - 1)) - longest).cast("int")
        notice = F.get(known, F.shiftright(begin, 32).cast("int"))
        same = F.transform(notice["words"], lambda word, k: F.get("words", at + k).eqNullSafe(word))
        return F.struct(at.alias("at"), notice.alias("notice"), same.alias("same"))

    def rated(x: Column) -> Column:
        notice = x["notice"]
        return F.struct(
            x["at"].alias("at"), notice["label"].alias("label"), notice["base"].alias("base"), notice["least"].alias("least"),
            (F.size(F.filter(x["same"], lambda s: s)) / F.size(x["same"])).alias("score"),
            F.forall(F.slice(x["same"], notice["key"], notice["key_words"]), lambda s: s).alias("key"),
        )

    rows = once(rows, "found", F.filter(F.transform(F.transform("agreed", compared), rated), lambda x: x["key"] & (x["score"] >= x["least"])))

    def joined(found: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ","), F.lit(""))

    base = F.filter("found", lambda x: x["base"])
    return rows.select(
        "doc_id",
        "n_words",
        F.when(F.col("found").isNull(), 0).otherwise(F.size(base)).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["at"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["at"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return license_notices(load(spark, tables_dir, "documents"))
