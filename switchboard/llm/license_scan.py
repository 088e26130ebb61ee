"""Find the licence of every file from notices in its text and licence files above it.

Each line, sentence and paragraph of a file, and every run of as many words as
a notice has, is compared with the notices of known licences: sparse TF-IDF
vectors, cosine similarity.  How rare a word is comes from all files.  A file without a notice of its own inherits from the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.tables import stored

#: Many licensed files reserve all other rights too, so this counts only where no licence is found.
RESERVED = "proprietary"
#: Usual notices: a licence's own standard header or opening, and the short forms in use.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0."),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "Released under the MIT License.", "Licensed under the MIT License."),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Licensed under the GNU General Public License, version 3."),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
        "Licensed under the GNU General Public License, version 2."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met", "Licensed under the BSD License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC0-1.0": ("To the extent possible under law, the author has dedicated all copyright to the public domain. CC0 1.0",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "Licensed under CC BY-SA 4.0."),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Licensed under CC BY-NC 4.0."),
    RESERVED: ("All rights reserved.", "Copyright. All rights reserved."),
}
SIMILARITY = 0.75
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+")


def count_words(files: DataFrame, words: frozenset[str]) -> dict[str, int]:
    """In how many files each of ``words`` occurs, and under "" how many files there are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for rows in batches:
            found[""] += len(rows)
            for text in rows["text"]:
                found.update(words.intersection(WORD.findall((text or "").lower())))
        yield pd.DataFrame({"word": list(found), "files": list(found.values())}).astype({"word": object, "files": "int64"})

    counts = files.select("text").mapInPandas(count, "word string, files bigint").groupBy("word").agg(F.sum("files").alias("files"))
    return {r["word"]: r["files"] for r in counts.collect()}  # at most a row for each word of the notices


class NoticeMatcher:
    """Cosine similarity of short texts to the notices."""

    def __init__(self, notices: Mapping[str, Sequence[str]], files_with: Mapping[str, int]):
        split = [(name, Counter(WORD.findall(text.lower()))) for name, texts in notices.items() for text in texts]
        self.names = [name for name, _ in split]
        files = files_with.get("", 0)
        self.unknown = math.log(files + 2)
        self.weight = {w: math.log((files + 2) / (files_with.get(w, 0) + 1)) for _, words in split for w in words}
        self.place = {w: i for i, w in enumerate(self.weight)}
        self.vectors = np.zeros((len(self.place), len(split)))
        for column, (_, words) in enumerate(split):
            for word, times in words.items():
                self.vectors[self.place[word], column] = times * self.weight[word]
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=0), 1e-12)
        self.lengths = [words.total() for _, words in split]
        # Words that no other licence's notices have; runs of words need one of them where there are any.
        self.telling = {name: {w for of, words in split if of == name for w in words} - {w for of, words in split if of != name for w in words}
                        for name in notices}
        # One more row for all words that no notice has.
        self.weights = np.array([*self.weight.values(), self.unknown])
        self.products = np.vstack([self.vectors * self.weights[:-1, None], np.zeros(len(split))])

    def best(self, text: str, least: float) -> tuple[float, str | None]:
        """The most similar notice's licence, if its similarity is at least ``least``."""
        words = Counter(WORD.findall(text.lower()))
        known = [(self.place[w], n * self.weight[w]) for w, n in words.items() if w in self.place]
        inside = sum(x * x for _, x in known)
        norm = inside + self.unknown**2 * sum(n * n for w, n in words.items() if w not in self.place)
        # What the notices' words weigh in the text bounds the similarity to any of them.
        if not inside or inside < least * least * norm:
            return 0.0, None
        places, weights = zip(*known)
        similarity = np.array(weights) @ self.vectors[list(places)] / math.sqrt(norm)
        top = int(similarity.argmax())
        return (float(similarity[top]), self.names[top]) if similarity[top] >= least else (0.0, None)

    def runs(self, words: list[str], places: np.ndarray, possible: np.ndarray, least: float) -> Iterator[str]:
        """The runs of words, each as long as a notice, that may be similar to it."""
        squares = np.append(0, np.cumsum(self.weights[places] ** 2))
        for notice in possible:
            length = self.lengths[notice]
            product = np.append(0, np.cumsum(self.products[places, notice]))
            # Repeated words only add to a run's norm, so this is never below its similarity.
            bound = (product[length:] - product[:-length]) / np.sqrt(np.maximum(squares[length:] - squares[:-length], 1e-12))
            for at in np.flatnonzero(bound >= least - 1e-6):
                yield " ".join(words[at : at + length])

    def scan(self, text: str | None, least: float) -> tuple[float, str | None]:
        """The best match among all parts of a text; the first of equals, and reserved rights last."""
        words = WORD.findall((text or "").lower())
        places = np.fromiter((self.place.get(w, len(self.place)) for w in words), dtype=np.int64, count=len(words))
        present = np.unique(places)
        # No part is more similar to a notice than the notice's words that the text has allow.
        possible = np.flatnonzero((self.vectors[present[present < len(self.place)]] ** 2).sum(axis=0) >= (least - 1e-6) ** 2)
        found = (0.0, None)
        if not len(possible):
            return found

        def better(match: tuple[float, str | None]) -> tuple[float, str | None]:
            return match if (match[0] > 0 and match[1] != RESERVED, match[0]) > (found[0] > 0 and found[1] != RESERVED, found[0]) else found

        for paragraph in re.split(r"\n\s*\n", text or ""):
            lines = paragraph.split("\n")
            for part in lines if len(lines) == 1 else [*lines, paragraph]:
                found = better(self.best(part, least))
            for part in SENTENCE_END.split(paragraph):
                found = better(self.best(part, least))
        for run in self.runs(words, places, possible, least):
            match = self.best(run, least)
            telling = self.telling.get(match[1])
            if not telling or not telling.isdisjoint(run.split(" ")):
                found = better(match)
        return found


def _scan(matcher: NoticeMatcher, least: float) -> Callable[[pd.Series], pd.DataFrame]:
    return lambda texts: pd.DataFrame([matcher.scan(t, least) for t in texts], columns=["similarity", "license"])


def parent(path: Column) -> Column:
    """The directory of a path; "" at the top, where the path's own is null."""
    return F.when(path != "", F.regexp_replace(path, r"/?[^/]*$", ""))


def nearest_directory_licenses(found: DataFrame) -> DataFrame:
    """For every ``directory`` of ``found``, the licence of the nearest one at or above it with a licence file.

    Only directories are joined to their ancestors, not files.
    """
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    licensed = found.where(named & F.col("license").isNotNull()).groupBy("directory").agg(
        F.array_join(F.array_sort(F.collect_set("license")), " OR ").alias("license")).withColumnRenamed("directory", "above")
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return (
        found.select("directory").where("directory is not null").distinct().withColumn("above", F.explode(F.array_distinct(ancestors)))
        .join(licensed, "above").groupBy("directory").agg(F.max_by(F.struct("license", "above"), F.length("above")).alias("nearest"))
        .select("directory", F.col("nearest.license").alias("inherited"), F.col("nearest.above").alias("above"))
    )


def scan_licenses(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = SIMILARITY) -> DataFrame:
    """``license``, ``similarity`` and ``license_from`` for every row of ``files`` (``path``, ``text``).

    ``license_from`` is ``text`` for a notice in the file itself, else the
    directory whose licence file decides ("" is the top).  Without either the
    three are null.  Several licence files in a directory give "A OR B".

    Columns of those three names are replaced; others are kept but for the
    text, which is only read.  Null and empty texts have no notice; a file
    without a path inherits nothing; repeated rows and paths are kept.
    """
    words = frozenset(w for texts in notices.values() for text in texts for w in WORD.findall(text.lower()))
    matcher = NoticeMatcher(notices, count_words(files, words))
    files = files.drop("license", "similarity", "license_from")
    scan = F.pandas_udf(_scan(matcher, least), "similarity double, license string")
    others = [c for c in files.columns if c != "text"]
    found = stored(files.select(
        F.struct(*others).alias("file"), "path", parent(F.col("path")).alias("directory"), scan("text").alias("own"),
    ).select("file", "path", "directory", F.col("own.license").alias("license"), F.col("own.similarity").alias("similarity")), "notices")
    own = F.col("license").isNotNull()
    return found.join(nearest_directory_licenses(found), "directory", "left").select(
        "file.*", F.coalesce("license", "inherited").alias("license"), F.when(own, F.col("similarity")).alias("similarity"),
        F.when(own, F.lit("text")).otherwise(F.col("above")).alias("license_from"))
