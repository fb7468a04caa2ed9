"""Finding licence names and licence notices in texts.

Names are phrases whose words stand side by side. Notices are found by an exact
set-similarity join between blocks of text and a few templates: a block matches
if it holds at least four fifths of a template's different words, in any order.
Creative Commons notices differ in one word only (nc, sa). That word must be held,
and as part of a licence name: CC BY-NC, but not the initials of a place or firm.

Template words are ordered by how often the corpus has them, rarest first. A
matching block must hold one of the first words of that order (the prefix), must
have enough template words at all, and must still have enough of them left after
the first one that it shares. So only texts with a rare template word are cut
into blocks, and no matching block is lost.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening sentences of well-known licence notices, by label.
NOTICES = {
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}
CONTAINED = 0.8
#: Words for conditions of Creative Commons licences that tell one notice from another.
CONDITIONS = ("nc", "sa")
_OTHERS = "(?:| (?:nc|nd|sa)| (?:nc|nd|sa) (?:nc|nd|sa))"
#: A condition in a licence name: after "cc by" or the like, or between "by" and a version.
_NAMED = rf"(?<= )(nc|sa)(?= )(?:(?<= (?:cc|cc by|commons by|under by){_OTHERS} ..)|(?<= by{_OTHERS} ..)(?={_OTHERS} [0-9]))"
#: Blocks have this many words and begin every half block, so a notice of up to half a block lies whole in one.
BLOCK = 96


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case with one blank before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS, " ")


def blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def name_columns(words: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """Places of the phrases in spaced words: how many, the first and last start, and the labels found."""
    n_words = blanks(words) - 1
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        found = F.contains(words, F.lit(f" {phrase} "))
        counts.append(F.when(found, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(found, blanks(F.substring_index(words, f" {phrase} ", 1))))
        lasts.append(F.when(found, n_words - len(phrase.split()) - blanks(F.substring_index(words, f" {phrase} ", -1))))
        labels.append(F.when(found, F.lit(label)))
    return {
        "n_words": n_words.cast("long"),
        "n_base": sum(counts[1:], counts[0]).cast("long"),
        "first_word": F.array_min(F.array(*firsts)).cast("long"),
        "last_word": F.array_max(F.array(*lasts)).cast("long"),
        "base": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def with_named_conditions(words: Column) -> Column:
    """Spaced words with a plus sign before each condition that is part of a licence name."""
    has_one = reduce(or_, [F.contains(words, F.lit(f" {c} ")) for c in CONDITIONS])
    return F.when(has_one, F.regexp_replace(words, _NAMED, r"+$1")).otherwise(words)


def notice_matches(texts: DataFrame, notices: dict[str, str], contained: float = CONTAINED) -> DataFrame:
    """``doc_id, label, containment`` of each notice found; ``texts`` has ``doc_id`` and spaced ``words``.

    A document has a row for each label, with the largest share of the notice's
    words that one block holds. A notice with a condition is found only where the
    block names that condition; CC BY-NC-SA has those of two notices and gets both labels.
    """
    spark = texts.sparkSession
    templates = {label: {f"+{w}" if w in CONDITIONS else w for w in text.split()} for label, text in notices.items()}
    vocabulary = sorted(set().union(*templates.values()))
    known = F.broadcast(spark.createDataFrame([(w,) for w in vocabulary], "word string"))
    split = F.split(F.trim(with_named_conditions(F.col("words"))), " ")
    counted = texts.select(F.explode(split).alias("word")).join(known, "word").groupBy("word").count().collect()
    uses = {r.word: r["count"] for r in counted}
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (w[0] != "+", uses.get(w, 0), w)))}

    needed = {label: math.ceil(contained * len(words) - 1e-9) for label, words in templates.items()}
    in_order = {label: sorted(rank[w] for w in words) for label, words in templates.items()}
    conditions = {label: sorted(rank[w] for w in words if w[0] == "+") for label, words in templates.items()}
    # Conditions come first in the order, so the first of them is all the prefix that their notices need.
    prefix = {label: ranks[: 1 if conditions[label] else len(ranks) - needed[label] + 1] for label, ranks in in_order.items()}
    first_words = sorted({w for w, k in rank.items() if any(k in p for p in prefix.values())})

    ranks = F.broadcast(spark.createDataFrame(sorted(rank.items()), "word string, rank int"))
    prefixes = F.broadcast(
        spark.createDataFrame(
            [(label, k, needed[label], in_order[label], conditions[label]) for label, p in prefix.items() for k in p],
            "label string, rank int, needed int, template array<int>, conditions array<int>",
        )
    )
    words = texts.select("doc_id", split.alias("word")).where(F.arrays_overlap("word", F.lit(first_words))).select("doc_id", F.posexplode("word").alias("at", "word"))
    step = F.floor(F.col("at") / (BLOCK // 2))
    blocks = (
        words.join(ranks, "word")
        .select("doc_id", "rank", F.explode(F.array(step, step - 1)).alias("block"))
        .groupBy("doc_id", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
        .where(F.size("held") >= min(needed.values()))
    )
    candidates = blocks.select("doc_id", "held", F.posexplode("held").alias("before", "rank")).join(prefixes, "rank").where(F.size("held") - F.col("before") >= F.col("needed"))
    shared = F.size(F.array_intersect("held", "template"))
    named = F.size(F.array_except("conditions", "held")) == 0
    return candidates.where((shared >= F.col("needed")) & named).groupBy("doc_id", "label").agg(F.max(shared / F.size("template")).alias("containment"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence names and notices of every whole text.

    ``n_base, first_word, last_word, base_labels`` tell of the names; ``labels``
    has those of the notices too. ``score`` is 1 where a name stands, else the
    largest share of a notice found, else 0. Null and empty texts have no words
    and no labels. Rows that share a ``doc_id`` are each scanned for names and
    share the notices found.
    """
    texts = documents.select("doc_id", spaced_words(F.col("text")).alias("words"))
    notices_found = notice_matches(texts, notices).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    named = texts.select("doc_id", *[c.alias(name) for name, c in name_columns(F.col("words"), phrases).items()])
    no_labels = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("base", F.coalesce("more", no_labels)))
    return named.join(notices_found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, to decide what a training set may hold."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
