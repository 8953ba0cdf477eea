"""License statements in documents, found by diagonal voting.

Known phrases and notices are templates. The hashes of all runs of k words of a
document are joined to the places where a template has the same run. Each match
votes for the diagonal (place in the document minus place in the template);
neighbouring diagonals are merged, so an inserted or missing word does not break
a notice in two, and what is left is verified against the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.common import text_slices

# Words are runs of digits, letters and characters beyond ASCII; this is what lies between them.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Runs of two words find the short phrases, runs of five the notices.
SHORT_RUN, LONG_RUN = 2, 5

# Runs of words that a span and a notice must share, of all that either has.
SIMILARITY = 0.8

# Names whose every mention counts as a place.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Other phrases that name a license.
PHRASES = {
    "bsd license": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "isc license": "isc",
    "eclipse public license": "epl", "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0 1 0": "cc0",
}

# Opening words of the notices that projects copy into their files.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer.",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License "
              "at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
           "was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software",
}

# Bytes hashed at a time, so that a very long text needs no more memory than a long one.
BLOCK = 1 << 20

# A random number for each byte of a word, the same for both cases of A-Z, and 0 for those between words.
VALUES = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]
VALUES[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def _mix(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered one to one, as in the finaliser of SplitMix64."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in the bytes of a text."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    begin = 0
    while begin < len(text):
        end = begin + BLOCK
        while end < len(text) and VALUES[text[end]]:
            end += 1
        values = VALUES[text[begin:end]]
        inside = values != 0
        first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if len(first):
            lengths = np.diff(np.r_[first, len(values)])
            powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
            place = np.arange(first[0], len(values)) - np.repeat(first, lengths)
            values[first[0]:] *= powers[place]
            starts.append(first + begin)
            hashes.append(_mix(np.add.reduceat(values, first)))
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)


def run_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short and the long run from every word (n x 2), and where each text's words begin and end.

    Runs that the end of a text cuts short are 0.
    """
    encoded = [t.encode() for t in texts]
    starts, hashes = word_hashes(np.frombuffer(b" ".join(encoded), np.uint8))
    edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded)]))
    left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(hashes))
    runs = np.zeros((len(hashes), 2), np.uint64)
    for column, length in enumerate((SHORT_RUN, LONG_RUN)):
        rolled = np.full(max(len(hashes) - length + 1, 0), length, np.uint64)
        for i in range(length):
            rolled = _mix(rolled + hashes[i:i + len(rolled)])
        runs[:len(rolled), column] = rolled
        runs[left < length, column] = 0
    return runs.view(np.int64), edges


def templates(spark: SparkSession, names: dict[str, str], phrases: dict[str, str],
              notices: dict[str, str]) -> DataFrame:
    """One row per run of words of each template: run, at (its place), and the template's properties.

    A template of fewer than five words is made of short runs and must match word for word.
    """
    known = [(text, label, text in names) for text, label in [*names.items(), *phrases.items()]]
    known += [(text, label, False) for label, text in notices.items()]
    runs, edges = run_hashes([text for text, _, _ in known])
    rows = []
    for i, (_, label, named) in enumerate(known):
        own = runs[edges[i]:edges[i + 1]]
        width, column = (SHORT_RUN, 0) if len(own) < LONG_RUN else (LONG_RUN, 1)
        rows += [(i, label, named, len(own), width, at, run)
                 for at, run in enumerate(own[:len(own) - width + 1, column].tolist())]
    return spark.createDataFrame(rows, "template INT, label STRING, named BOOLEAN, length INT, width INT, at INT, run BIGINT")


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", names: dict[str, str] = NAMES,
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """key, content (a hash of the text), label, named, first and last word, and similarity of every license statement.

    `named` marks mentions of `names`. Rows that repeat a key and its text yield
    their spans once; null and empty texts yield none. Words count from 0.
    """
    keyed = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("content"),
                        F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, edges = run_hashes(part.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(2 * edges, pa.int32()), pa.array(found.ravel()))
            yield pa.record_batch({"key": part.column("key"), "content": part.column("content"), "runs": lists})

    hashed = keyed.mapInArrow(run, T.StructType([*keyed.schema.fields[:2], T.StructField("runs", T.ArrayType(T.LongType()))]))
    runs = (hashed.select("key", "content", F.posexplode("runs").alias("place", "run"))
            .withColumn("place", F.shiftright("place", 1)))
    # The templates are a few hundred rows given by the caller, whatever the size of the documents.
    known = F.broadcast(templates(docs.sparkSession, names, phrases, notices))
    same = ["key", "content", "template", "label", "named", "length", "width"]
    votes = (runs.join(known, "run").withColumn("diagonal", F.col("place") - F.col("at"))
             .groupBy(*same, "diagonal").agg(F.collect_set("at").alias("matched")))
    # A tenth of a notice may be inserted or missing between two diagonals of one statement.
    line = Window.partitionBy("key", "content", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > F.floor(F.col("length") / 10)
    merged = (votes.withColumn("breaks", F.coalesce(apart.cast("int"), F.lit(0)))
              .withColumn("statement", F.sum("breaks").over(line))
              .groupBy(*same, "statement")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("shared"),
                   F.min(F.col("diagonal") + F.array_min("matched")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("matched") + F.col("width") - 1).alias("last_word")))
    spanned = F.col("last_word") - F.col("first_word") - F.col("width") + 2
    either = spanned + F.col("length") - F.col("width") + 1 - F.col("shared")
    needed = F.when(F.col("length") < LONG_RUN, 1.0).otherwise(SIMILARITY)
    return (merged.withColumn("similarity", F.col("shared") / either).where(F.col("similarity") >= needed)
            .select(F.col("key").alias(key), "content", "label", "named", F.col("first_word").cast("bigint"),
                    F.col("last_word").cast("bigint"), "similarity"))


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, the places that name a license, the labels found, and a score.

    n_base counts the places of NAMES, first_word and last_word are the smallest
    and largest of their starts, and base_labels are their labels. `labels` adds
    those of other phrases and of notices. The score is the highest similarity of
    a statement to its template, 0 without one. Every input row gives one row,
    also with a null or repeated key or a null text.
    """
    places = F.when(F.col("named"), F.col("first_word"))
    found = (license_spans(docs, key, text).groupBy(F.col(key).alias("of"), F.col("content").alias("with"))
             .agg(F.count(places).alias("n_base"), F.min(places).alias("first_word"), F.max(places).alias("last_word"),
                  F.collect_set(F.when(F.col("named"), F.col("label"))).alias("base_labels"),
                  F.collect_set("label").alias("labels"), F.max("similarity").alias("score")))
    rows = docs.select(key, F.xxhash64(docs[text]).alias("content"),
                       F.size(F.array_remove(F.split(F.coalesce(docs[text].cast("string"), F.lit("")), BETWEEN), ""))
                       .cast("bigint").alias("n_words"))
    joined = lambda labels: F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))
    return (rows.join(found, F.col(key).eqNullSafe(F.col("of")) & (F.col("content") == F.col("with")), "left")
            .select(key, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    joined("base_labels").alias("base_labels"), joined("labels").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
