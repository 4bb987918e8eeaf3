"""Finding the license of every file of a source tree.

A notice in a file is recognised by its likeness to template texts: a sliding stretch of as
many words as the template has becomes a sparse TF-IDF vector, in each passage that speaks of
licensing and in each of its lines that does. The template with the highest cosine names the
license, so a copyright line or other text beside a notice doesn't count against it. Document
frequencies come from all passages of the corpus and the templates. Words in fewer than one
of a thousand passages weigh the same, so weights don't grow with the corpus.

One word can tell two licenses apart ("Lesser", "Affero", a version) and hardly moves a cosine over thirty. So
a stretch only counts if it has the template's ``DECIDING`` words and version, and none of another license.
Of equally close stretches the first in the file decides, as license texts name others further down.

Files without a notice of their own inherit: a license file (``LICENSE``, ``COPYING`` and the
like) covers its directory and everything below, unless a directory further down
has one. That holds for a license text that no template matches, too: files below it have an
unknown license, not one from further up. Directories are joined with the license files of all their ancestors, and the
nearest wins; each distinct directory is resolved once, so a directory with very many
files costs no more than others.

A null path counts as a file in the root; null and empty texts have no notice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import once, small_batches
from rsvpflow.plans.storage import run_folder

# Usual wordings of license notices, and the titles or opening words of license texts.
GNU = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License"
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See LICENSE file in the project root for full license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("Zlib", "Released under the zlib License."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-3.0", GNU.format("This program", ":", "", ",", "3")),
    ("GPL-2.0", GNU.format("This program", ";", "", ";", "2")),
    ("LGPL-3.0", GNU.format("This program", ":", "Lesser ", ",", "3")),
    ("LGPL-3.0", GNU.format("This library", ":", "Lesser ", ",", "3")),
    ("LGPL-2.1", GNU.format("This library", ";", "Lesser ", ";", "2.1")),
    ("AGPL-3.0", GNU.format("This program", ":", "Affero ", ",", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License, CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
]
# Words that only some licenses may have.
DECIDING = {
    "mit", "apache", "bsd", "isc", "zlib", "mozilla", "gnu", "lesser", "library", "affero", "commons", "noncommercial", "nc", "sharealike", "sa",
    "noderivatives", "noderivs", "nd",
}
# A license whose text holds all of another's.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
NOTICE = r"(?i)licen[cs]e|copyright|permission (is|to use)|redistribut|free software|neither the name"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)([.-][^/]*)?$"
# Names that only license texts have: no lists of credits (NOTICE) and no code (license.py).
LICENSE_TEXT = (
    r"(^|/)((LICEN[CS]E|COPYING|UNLICENSE)([.-][^/]*)?"
    r"|(?i:licen[cs]e|copying|unlicense)(-[^/.]+)?(\.(?i:txt|md|rst|html?))?)$"
)
AROUND = 3  # lines
LEAST_COSINE = 0.5
RAREST = 1 / 1000  # share of the passages below which words weigh the same
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)?")


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def unit_vector(counts: Counter, idf: dict[str, float]) -> dict[str, float]:
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in counts.items()}
    norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
    return {t: w / norm for t, w in weights.items()}


@dataclass(frozen=True)
class Template:
    """One wording of a license: its unit vector and length, the words it needs, and those of other licenses."""

    license: str
    vector: dict[str, float]
    size: int
    needed: set[str]
    foreign: set[str]
    versions: set[str]


def template(license_id: str, text: str, idf: dict[str, float]) -> Template:
    own, counts = terms(license_id), terms(text)
    allowed = own.keys() | {t for name, other in TEMPLATES if name == license_id for t in terms(other)}
    version = re.search(r"-([0-9]+)\.([0-9]+)$", license_id)
    versions = {".".join(version.groups())} | ({version[1]} if version[2] == "0" else set()) if version else set()
    return Template(license_id, unit_vector(counts, idf), counts.total(), DECIDING & counts.keys(), DECIDING - allowed, versions)


def likeness(words: list[str], wanted: Template, idf: dict[str, float], rare: float) -> tuple[float, int]:
    """The highest cosine of a template with as many successive words (or all, if fewer) that could be its license, and where (below 0)."""
    counts: Counter = Counter()
    dot = square = 0.0
    missing, foreign, versions = len(wanted.needed), 0, 0
    best, size = (0.0, 0), wanted.size
    for i, word in enumerate(words):
        for changed, step in ((word, 1), (words[i - size], -1)) if i >= size else ((word, 1),):
            n, weight = counts[changed], idf.get(changed, rare)
            before = (1 + math.log(n)) * weight if n else 0.0
            after = (1 + math.log(n + step)) * weight if n + step else 0.0
            counts[changed] = n + step
            dot += wanted.vector.get(changed, 0.0) * (after - before)
            square += after * after - before * before
            missing -= (changed in wanted.needed) * ((n + step > 0) - (n > 0))
            foreign += step * (changed in wanted.foreign)
            versions += step * (changed in wanted.versions)
        if i + 1 >= min(size, len(words)) and not missing and not foreign and (versions or not wanted.versions):
            best = max(best, (round(dot / math.sqrt(square), 3), -i))
    return best


def notices(files: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The best matching license of every file that has one: ``file_id``, ``license`` and ``cosine``.

    A passage reaches from three lines before a line that speaks of licensing to three lines after
    the last such line with at most two others between, as notices are often wrapped.
    """
    spark = files.sparkSession
    folder = run_folder(spark, "licenses")
    texts = files.where(F.col("text").rlike(NOTICE)).select("file_id", once(F.split("text", "\n")).alias("lines"))
    speaking = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(NOTICE))
    texts = texts.select("file_id", "lines", once(speaking).alias("at"))
    starts = F.filter("at", lambda i, n: F.coalesce(i - F.get("at", n - 1) > AROUND, F.lit(True)))
    ends = F.filter("at", lambda i, n: F.coalesce(F.get("at", n + 1) - i > AROUND, F.lit(True)))

    def passage(start: Column, end: Column) -> Column:
        begin = F.greatest(start - AROUND, F.lit(0))
        return F.array_join(F.slice("lines", begin + 1, end + AROUND + 1 - begin), "\n")

    found = texts.select("file_id", F.posexplode(F.zip_with(starts, ends, passage)).alias("n", "text"))
    found.write.parquet(f"{folder}/passages")
    passages = spark.read.schema("file_id BIGINT, n INT, text STRING").parquet(f"{folder}/passages")

    templates = [(name, terms(text)) for name, text in TEMPLATES]
    total = passages.count() + len(templates)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM.pattern), F.lit(0)))
    seen = passages.select(F.explode(words).alias("term")).groupBy("term").count().where(F.col("count") > total * RAREST)
    frequency = Counter({r.term: r["count"] for r in seen.collect()})  # at most 1,000 times the words of a mean passage
    frequency.update(t for _, counts in templates for t in counts)
    rare = 1 - math.log(max(RAREST, 1 / total))
    idf = {t: min(rare, 1 + math.log(total / n)) for t, n in frequency.items()}
    wordings = [template(name, text, idf) for name, text in TEMPLATES]

    def closest(text: str) -> tuple[float, str]:
        """The license whose wording is closest, the first in the text if several are; not one whose text another found one holds."""
        stretches, before = [(0, TERM.findall(text.lower()))], 0
        for line in text.split("\n"):
            words = TERM.findall(line.lower())
            if re.search(NOTICE, line):
                stretches.append((before, words))
            before += len(words)
        present, best = set(stretches[0][1]), {}
        for wanted in wordings:
            # No stretch can be closer than the template's own part that the text has.
            if wanted.needed <= present and sum(w * w for t, w in wanted.vector.items() if t in present) >= least_cosine**2:
                for start, words in stretches:
                    cosine, at = likeness(words, wanted, idf, rare)
                    if cosine >= least_cosine:
                        best[wanted.license] = max(best.get(wanted.license, (0.0, 0)), (cosine, at - start))
        for larger, part in EXTENDS.items():
            if larger in best:
                best.pop(part, None)
        (cosine, _), name = max(((found, name) for name, found in best.items()), default=((0.0, 0), ""))
        return cosine, name

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {text: closest(text) for text in batch["text"].unique()}
            best = [found[text] for text in batch["text"]]
            yield pd.DataFrame({"file_id": batch["file_id"], "n": batch["n"], "cosine": [c for c, _ in best], "license": [n for _, n in best]})

    columns = "file_id BIGINT, n INT, cosine DOUBLE, license STRING"
    with small_batches(spark):
        passages.mapInPandas(match, columns).where(F.col("cosine") >= least_cosine).write.parquet(f"{folder}/matched")
    matched = spark.read.schema(columns).parquet(f"{folder}/matched")
    found = matched.groupBy("file_id", "license").agg(F.max(F.struct("cosine", (-F.col("n")).alias("first"), "license")).alias("found"))
    found = found.groupBy("file_id").agg(F.collect_list("found").alias("found"))
    for larger, part in EXTENDS.items():
        other = F.filter("found", lambda f: f["license"] != part)
        found = found.withColumn("found", F.when(F.exists("found", lambda f: f["license"] == larger), other).otherwise(F.col("found")))
    best = found.select("file_id", F.array_max("found").alias("best"))
    return best.select("file_id", "best.license", "best.cosine")


def file_licenses(files: DataFrame) -> DataFrame:
    """The license of every file (``file_id``, ``path``, ``text``), its own or an inherited one.

    Returns ``file_id``, ``path``, ``license`` (null if none applies or it is unknown), ``cosine`` (of its own
    notice) and ``inherited_from`` (the directory whose license file decided).
    """
    spark = files.sparkSession
    folder = run_folder(spark, "file-licenses")
    own = notices(files)
    directory = F.regexp_replace(F.coalesce("path", F.lit("")), r"/?[^/]*$", "")
    rows = files.select("file_id", "path", directory.alias("directory")).join(own, "file_id", "left")
    rows.write.parquet(f"{folder}/own")
    rows = spark.read.schema("file_id BIGINT, path STRING, directory STRING, license STRING, cosine DOUBLE").parquet(f"{folder}/own")

    recognised = F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull()
    declared = rows.where(recognised | F.col("path").rlike(LICENSE_TEXT))
    declared = declared.groupBy(F.col("directory").alias("ancestor")).agg(F.max(F.struct("cosine", "license"))["license"].alias("given"))
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.when(F.col("directory") == "", 0).otherwise(F.size(parts)))
    above = rows.select("directory").distinct().select("directory", F.explode(depths).alias("depth"))
    above = above.withColumn("ancestor", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(declared, "ancestor").groupBy("directory").agg(F.max(F.struct("depth", "ancestor", "given")).alias("near"))
    nearest.write.parquet(f"{folder}/directories")
    nearest = spark.read.schema(nearest.schema).parquet(f"{folder}/directories")
    inherits = F.col("license").isNull()
    return rows.join(nearest, "directory", "left").select(
        "file_id", "path", F.coalesce("license", "near.given").alias("license"), "cosine",
        F.when(inherits, F.col("near.ancestor")).alias("inherited_from"),
    )
