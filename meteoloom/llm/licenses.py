"""Licence names and notices in texts, found by their rarest words.

An index lists where each template holds its rarest words, those that the
fewest texts have. A text's words are looked up in it: each one found says where
the template would have to begin. Where the rare words of a template agree on
that place, its key phrases are compared word by word. Names must stand there
exactly. Longer notices may have words added or left out, so theirs agree within
an eighth of the notice's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, table
from meteoloom.llm.words import Words, pieces, split_words


@dataclass(frozen=True)
class Template:
    """A licence's name, or with ``keys`` a notice that must hold those phrases."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


BASE = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
TEMPLATES = (
    *BASE,
    Template("agpl", "affero general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("cc0", "cc0 1 0"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by", "creative commons attribution 4 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
             "the following conditions are met", ("in source and binary forms", "following conditions")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted", ("permission to use copy modify", "with or without fee")),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
             ("except in compliance with the license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
             "public license as published by the free software foundation", ("free software", "gnu general public license")),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)
RARE = 4  # words of each template in the index
SHARE = 0.7  # of a notice's different words that must stand at its place

# Words are runs of digits, letters and characters outside ASCII.
GAPS = np.ones(256, bool)
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

FOUND = pa.struct([("label", pa.string()), ("name", pa.string()), ("start", pa.int64()), ("score", pa.float64())])
SCAN_DDL = "n_words bigint, found array<struct<label:string,name:string,start:bigint,score:double>>"


def word_hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), GAPS).hashes()


@dataclass(frozen=True)
class Index:
    """Where templates hold their rarest words. The places of word ``i`` are
    those from ``first[i]`` up to ``first[i + 1]``. A template is looked at
    where ``needed`` of its rare words agree within ``slack`` words."""

    templates: tuple[Template, ...]
    words: np.ndarray
    first: np.ndarray
    template: np.ndarray
    offset: np.ndarray
    needed: np.ndarray
    slack: np.ndarray


def build_index(templates: tuple[Template, ...], often: dict[int, int], rare: int = RARE) -> Index:
    """``often`` has the number of texts that hold a word, by its hash."""
    places, needed, slack = [], [], []
    for number, template in enumerate(templates):
        own = word_hashes(template.text)
        chosen = sorted(set(own.tolist()), key=lambda word: (often.get(word, 0), word))[:rare]
        places += [(word, number, offset) for offset, word in enumerate(own.tolist()) if word in chosen]
        needed.append(len(chosen) if not template.keys else -(-len(chosen) // 2))
        slack.append(len(own) // 8 if template.keys else 0)
    places.sort()
    listed = np.array([word for word, _, _ in places], np.uint64)
    words, first = np.unique(listed, return_index=True)
    return Index(templates, words, np.append(first, len(places)), np.array([t for _, t, _ in places], int),
                 np.array([o for _, _, o in places], int), np.array(needed, int), np.array(slack, int))


def _candidates(words: Words, hashes: np.ndarray, index: Index) -> tuple[np.ndarray, ...]:
    """Where enough rare words of a template agree: its number, the text's
    number, and the first and last word it would begin at."""
    at = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
    hit = np.flatnonzero(index.words[at] == hashes)
    word = at[hit]
    often = index.first[word + 1] - index.first[word]
    ends = np.cumsum(often)
    place = np.repeat(index.first[word] - ends + often, often) + np.arange(ends[-1] if len(ends) else 0)
    template, start = index.template[place], np.repeat(hit, often) - index.offset[place]
    row, word = np.repeat(np.searchsorted(words.first, hit, "right") - 1, often), np.repeat(word, often)
    order = np.lexsort((start, row, template))
    template, start, row, word = template[order], start[order], row[order], word[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (template[1:] != template[:-1]) | (row[1:] != row[:-1]) | (np.diff(start) > index.slack[template[1:]])
    group = np.cumsum(fresh) - 1
    agreed = np.bincount(np.unique(group * len(index.words) + word) // len(index.words), minlength=fresh.sum())
    first = np.flatnonzero(fresh)
    last = np.append(first, len(start))[1:] - 1
    kept = agreed >= index.needed[template[first]]
    return template[first][kept], row[first][kept], start[first][kept], start[last][kept]


def _stands(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether ``phrase`` stands somewhere in ``words``."""
    starts = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    return any((words[at:at + len(phrase)] == phrase).all() for at in starts)


def scan(texts: pa.Array, index: Index) -> tuple[np.ndarray, list[tuple[int, int, str, str, float]]]:
    """Each text's number of words, and what is found in them: text, first
    word, label, name and score, in the order of their places."""
    words = split_words(texts, GAPS)
    hashes = words.hashes()
    template, row, least, most = _candidates(words, hashes, index)
    found = []
    for number, own in enumerate(index.templates):
        phrase, mine = word_hashes(own.text), np.flatnonzero(template == number)
        begin, end = words.first[row[mine]], words.first[row[mine] + 1]
        if not own.keys:
            start = least[mine]
            inside = (start >= begin) & (start + len(phrase) <= end)
            mine, start, begin = mine[inside], start[inside], begin[inside]
            right = (hashes[start[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            found += [(r, s, own.label, own.text, 1.0) for r, s in zip(row[mine][right].tolist(), (start - begin)[right].tolist(), strict=True)]
            continue
        keys, different = [word_hashes(key) for key in own.keys], np.unique(phrase)
        for r, low, high, a, b in zip(row[mine], least[mine], most[mine], begin, end, strict=True):
            around = hashes[max(a, low - index.slack[number]):min(b, high + len(phrase) + index.slack[number])]
            share = float(np.isin(different, around).mean())
            if share >= SHARE and all(_stands(around, key) for key in keys):
                found.append((int(r), max(0, int(low - a)), own.label, own.text, share))
    return words.counts, sorted(found)


def word_frequencies(rows: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[int, int]:
    """In how many texts each word of the templates occurs, by its hash."""
    known = np.unique(np.concatenate([word_hashes(template.text) for template in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(len(known), np.int64)
        for piece in pieces(batches):
            words = split_words(piece.column("text"), GAPS)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            row = np.searchsorted(words.first, hit, "right") - 1
            often += np.bincount(np.unique(row * len(known) + at[hit]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(often)], ["word", "n"])
    totals = rows.select(F.col(text).alias("text")).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word % 2**64: row.n for row in totals.collect()}  # one row for each word of the templates


def find_licenses(rows: DataFrame, text: str = "text", into: str = "licenses", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``rows`` with a column ``into``: struct<n_words, found>, where ``found``
    is an array of struct<label, name, start, score> by start.

    ``name`` is the template's text, ``start`` the number of its first word in
    the text (from 0) and ``score`` the share of its words that stand there: 1
    for names. Case counts for letters outside ASCII only. Null and empty texts
    have no words. Repeated rows each get their result. A column named ``into``
    is replaced.
    """
    index = build_index(templates, word_frequencies(rows, templates, text))

    def look(texts: pa.Array) -> pa.Array:
        counts, ends, found = [np.zeros(0, int)], [np.zeros(1, int)], []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            own, here = scan(piece.column("text"), index)
            counts.append(own)
            ends.append(len(found) + np.cumsum(np.bincount([row for row, *_ in here], minlength=len(own))))
            found += here
        values = [pa.array([one[at] for one in found], field.type) for at, field in zip((2, 3, 1, 4), FOUND, strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.StructArray.from_arrays(values, fields=list(FOUND)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), lists], ["n_words", "found"])
    fresh = free_name(rows, "made")
    return rows.withColumn(fresh, F.arrow_udf(look, SCAN_DDL)(F.col(text))).drop(into).withColumnRenamed(fresh, into)


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda one: one["label"]))), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in every document: its number of words, how
    often and where the best-known names stand, their labels, all labels, and
    the best score."""
    scanned = find_licenses(table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("licenses.found", lambda one: one["name"].isin([template.text for template in BASE]))
    starts = F.transform(base, lambda one: one["start"])
    scores = F.transform("licenses.found", lambda one: one["score"])
    return scanned.select("doc_id", "licenses.n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), _labels(base).alias("base_labels"),
                          _labels(F.col("licenses.found")).alias("labels"), F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
