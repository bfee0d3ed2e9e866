"""Finding license notices, with DataFrame functions only.

Exact phrases are counted in the text. Reworded notices are found by an exact set-similarity join of
overlapping text blocks with templates, whatever lines a notice is wrapped over. Words are ordered by
how few blocks hold them, and a block is compared with a template only if they share one of the
template's rarest words, if the block has enough of its words, and if enough of them can still follow.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}
"""Opening words of common notices, lower-cased and without punctuation."""

BLOCK_STEP = 64
"""A block starts every so many words, or as many as the longest template has, and is twice as long."""

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_apart(text: Column) -> Column:
    """The text's lower-cased words, each with a blank on either side of its own; empty without words."""
    words = F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), F.replace(words, F.lit(" "), F.lit("  ")), F.lit(" ")))


def _count(words: Column) -> Column:
    return F.regexp_count(words, F.lit(" [^ ]")).cast("long")


def find_phrases(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_places, first_word, last_word, labels): where license phrases stand.

    A place is a word from which on the words of a phrase follow one another; words count from 0. First
    and last are null, and labels empty, where there is none. A null text has no words.
    """
    apart = documents.select(key, _words_apart(F.coalesce(text, F.lit(""))).alias("words"))
    ahead = {phrase: "(?= " + "  ".join(phrase.split()) + " )" for phrase in phrases}
    some = F.col("words").rlike("|".join(ahead.values()))
    words_before = lambda part: _count(F.when(part == "", "").otherwise(F.concat(part, F.lit(" "))))
    any_ahead = "(?:" + "|".join(ahead.values()) + ")"
    places = sum((F.regexp_count("words", F.lit(look)) for look in ahead.values()), F.lit(0))
    found = F.array(*(F.when(F.col("words").rlike(look), phrases[phrase]) for phrase, look in ahead.items()))
    return apart.select(
        key,
        _count(F.col("words")).alias("n_words"),
        F.when(some, places).otherwise(0).cast("long").alias("n_places"),
        F.when(some, words_before(F.regexp_extract("words", f"(?s)^(.*?){any_ahead}", 1))).alias("first_word"),
        F.when(some, words_before(F.regexp_extract("words", f"(?s)^(.*){any_ahead}", 1))).alias("last_word"),
        F.when(some, F.array_sort(F.array_distinct(F.array_compact(found)))).otherwise(F.array().cast("array<string>")).alias("labels"),
    )


def match_templates(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, block, label, containment): every block that holds at least `threshold` of a template's distinct words.

    Block k starts at word k times the step, which is `BLOCK_STEP` or the longest template's number of words,
    so some block holds a whole notice of any template. The templates are a short list in the program.
    """
    step = max(BLOCK_STEP, *(len(words.split()) for words in templates.values()))
    sets = {label: set(words.split()) for label, words in templates.items()}
    needed = {label: math.ceil(threshold * len(words) - 1e-9) for label, words in sets.items()}
    vocabulary = sorted(set().union(*sets.values()))
    # Words outside all templates add to no overlap, so blocks are compared by their other words alone.
    known = lambda words: F.array(*map(F.lit, sorted(words)))
    split = documents.select(key, F.split(F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " ")), " ").alias("all"))
    starts = F.sequence(F.lit(1), F.size("all"), F.lit(step))
    spans = F.transform(starts, lambda start: F.slice("all", start, 2 * step))
    blocks = split.select(key, F.posexplode(spans).alias("block", "span")).select(
        key, "block", F.array_intersect("span", known(vocabulary)).alias("words")
    )
    held = blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    counts = {row.word: row["count"] for row in held}
    order = {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    index = []
    for label, words in sets.items():
        ranks = sorted(order[word] for word in words)
        for at, rank in enumerate(ranks[: len(ranks) - needed[label] + 1]):
            index.append((rank, label, needed[label], len(ranks), len(ranks) - at, ranks))
    prefixes = F.broadcast(
        documents.sparkSession.createDataFrame(
            index, "rank int, label string, needed int, size int, template_left int, ranks array<int>"
        )
    )
    rank_of = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    first_words = {word for word, rank in order.items() if rank in {entry[0] for entry in index}}
    ranked = (
        blocks.where(F.size("words") >= min(needed.values()))
        .where(F.arrays_overlap("words", known(first_words)))
        .select(key, "block", F.array_sort(F.transform("words", lambda word: rank_of[word])).alias("held"))
        .select("*", F.posexplode("held").alias("at", "rank"))
    )
    common = F.array_intersect("held", "ranks")
    return (
        ranked.join(prefixes, "rank")
        .where((F.size("held") >= F.col("needed")) & (F.size("held") - F.col("at") >= 1))
        .where(F.get(common, F.lit(0)) == F.col("rank"))  # once a pair, at the first word they share
        .where(F.least(F.col("template_left"), F.size("held") - F.col("at")) >= F.col("needed"))
        .where(F.size(common) >= F.col("needed"))
        .select(key, "block", "label", (F.size(common) / F.col("size")).alias("containment"))
    )


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What `find_phrases` returns, with `all_labels` (those of templates too) and `score`.

    The score is 1 with a phrase, else the largest containment of a template, else 0.
    """
    matched = (
        match_templates(documents, key=key, text=text)
        .groupBy(key)
        .agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    )
    nothing = F.array().cast("array<string>")
    return (
        find_phrases(documents, key=key, text=text)
        .join(matched, key, "left")
        .withColumn("all_labels", F.array_sort(F.array_union("labels", F.coalesce("matched", nothing))))
        .withColumn("score", F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))))
        .drop("matched", "containment")
    )
