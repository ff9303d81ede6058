"""Licences of files: notices matched to templates, and inherited from directories.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Standard notices of common licences, sentence by sentence, and the short forms in use.
TEMPLATES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
for code, title in {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike",
}.items():
    TEMPLATES[f"CC-{code}-4.0"] = [
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under the Creative Commons {title} 4.0 International License",
        f"Creative Commons {title} 4.0 International Public License",
    ]
# Titles, and tags such as "SPDX-License-Identifier: MIT", which are read as "License MIT".
for license_name, own_templates in TEMPLATES.items():
    own_templates.append(f"License {license_name}")
TAG = r"spdx-license-identifier:\s*([\w.-]+?)(?:-only|-or-later)?(?![\w.-])"
# The notices of the BSD licences begin alike; these sentences tell which it is, the last one found counts.
BSD_CLAUSES = {"BSD-2-Clause": 1, "BSD-3-Clause": 1}
# File names that speak for their directory and what lies below it.
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)(?:[._-].*)?$"
# Least cosine of a passage and a template that counts as a notice.
SIMILARITY = 0.75
WORD = r"[a-z0-9]+"
# Words that tell versions and variants of a licence apart, each with its bit.
VERSIONS = {"1": 1, "2": 2, "3": 4, "4": 8}
VARIANTS = {"nc": 16, "noncommercial": 16, "nd": 32, "noderivatives": 32, "sa": 64, "sharealike": 64, "lesser": 128, "affero": 256}
MARKS = VERSIONS | VARIANTS
# Licences with a later version, which stands for a notice that names none.
SUPERSEDED = ["GPL-2.0", "LGPL-2.1"]
# Words in fewer than one file of so many weigh alike, which bounds the table of weights.
RARE = 100
# Sentence ends, but not the one in "v. 2.0", and empty lines.
SENTENCE_END = r"\n\s*\n|(?<=[.!?][\"')]?)(?<!\bv\.)\s+"


def words_of(lowered: Column) -> Column:
    """The words of a text in lower case, with an empty one where it begins or ends otherwise."""
    return F.split(lowered, r"[^a-z0-9]+")


def word_weights(texts: DataFrame, text_column: str) -> tuple[dict[str, float], float, dict[str, int]]:
    """Inverse document frequency of the frequent words and those of the templates, that of all others, and the words' files."""
    total = max(texts.count(), 1)
    known = sorted({w for own in TEMPLATES.values() for text in own for w in re.findall(WORD, text.lower())})
    words = texts.select(F.explode(F.array_distinct(words_of(F.lower(text_column)))).alias("word")).where("word != ''")
    often = dict(words.groupBy("word").count().where((F.col("count") * RARE >= total) | F.col("word").isin(known)).collect())
    rare = 1 + math.log(min(total, RARE))
    return {w: min(rare, 1 + math.log(total / often.get(w, 1))) for w in {*known, *often}}, rare, often


def template_vectors(weight: dict[str, float], often: dict[str, int]) -> tuple[list[tuple[str, int, int, str, float]], set[str]]:
    """Unit TF-IDF vectors of the templates with their marks, and words in files of which every notice has one.

    A passage without some words of a template has a cosine of at most the
    length of what is left of it.  So the words found in the fewest files are
    taken until the rest is too short for a notice.
    """
    rows, telling = [], set()
    for name, own in TEMPLATES.items():
        for at, text in enumerate(own):
            words = Counter(re.findall(WORD, text.lower()))
            norm = math.sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))
            shares = {w: n * weight[w] / norm for w, n in words.items()}
            marks = sum({MARKS.get(w, 0) for w in words})
            rows += [(name, at, marks, w, share) for w, share in shares.items()]
            left = 1.0
            for w in sorted(shares, key=lambda w: (often.get(w, 0), -shares[w], w)):
                if left < (SIMILARITY - 1e-6) ** 2:
                    break
                if w in often:
                    telling.add(w)
                left -= shares[w] ** 2
    return rows, telling


def passages(text: Column) -> Column:
    """Lines of a text, and its sentences joined over line ends and the comment signs after them."""
    flowing = F.regexp_replace(text, r"(?:\r\n?|\n)[^\p{Alnum}\r\n]*+", "\n")
    return F.array_union(F.split(text, r"[\r\n]+"), F.split(flowing, SENTENCE_END))


def notices(files: DataFrame, key: str, text_column: str) -> DataFrame:
    """Best licence of each file by the cosine of its passages to the templates: ``key``, ``license``, ``similarity``.

    A passage that names another version or variant than the template is no
    notice of it.  One that names no version stands for the latest.
    """
    weight, rare, often = word_weights(files, text_column)
    rows, telling = template_vectors(weight, often)
    spark = files.sparkSession
    templates = F.broadcast(spark.createDataFrame(rows, "license string, template int, marks int, word string, share double"))
    weights = F.broadcast(spark.createDataFrame([(w, x, MARKS.get(w, 0)) for w, x in sorted(weight.items())], "word string, weight double, mark int"))
    has_telling = rf"(?<![a-z0-9])(?:{'|'.join(sorted(telling))})(?![a-z0-9])"
    lowered = files.select(key, F.regexp_replace(F.lower(text_column), TAG, "license $1").alias("text")).where(F.arrays_overlap(words_of(F.col("text")), F.array(*map(F.lit, sorted(telling))).cast("array<string>")))
    lines = lowered.select(key, F.posexplode(passages(F.col("text"))).alias("line", "own")).where(F.col("own").rlike(has_telling))
    counted = lines.select(key, "line", F.explode(F.regexp_extract_all("own", F.lit(f"({WORD})"))).alias("word")).groupBy(key, "line", "word").agg(F.count("*").alias("n"))
    valued = counted.join(weights, "word", "left").withColumn("value", F.col("n") * F.coalesce("weight", F.lit(rare)))
    norms = valued.groupBy(key, "line").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"), F.bit_or(F.coalesce("mark", F.lit(0))).alias("named"))
    products = valued.join(templates, "word").groupBy(key, "line", "license", "template", "marks").agg(F.sum(F.col("value") * F.col("share")).alias("product"))
    cosine = F.round(F.col("product") / F.col("norm"), 6)
    versions, variants = F.lit(sum(VERSIONS.values())), F.lit(sum(set(VARIANTS.values())))
    named, marks = F.col("named"), F.col("marks")
    same_version = ((named.bitwiseAND(versions) == 0) & ~F.col("license").isin(SUPERSEDED)) | (named.bitwiseAND(marks).bitwiseAND(versions) == marks.bitwiseAND(versions))
    agrees = same_version & (named.bitwiseAND(variants) == marks.bitwiseAND(variants))
    close = products.join(norms, [key, "line"]).withColumn("similarity", cosine).where((F.col("similarity") >= SIMILARITY) & agrees)
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license"))
    clause = F.lit(False)
    for name, at in BSD_CLAUSES.items():
        clause |= (F.col("license") == name) & (F.col("template") == at)
    found = close.groupBy(key).agg(best.alias("best"), F.max(F.when(clause, F.col("license"))).alias("bsd"))
    license = F.when(F.col("best.license").isin(*BSD_CLAUSES), F.coalesce("bsd", "best.license")).otherwise(F.col("best.license"))
    return found.select(key, license.alias("license"), "best.similarity")


def file_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """The licence of each file: its own notice's, or that of the nearest directory above with a licence file.

    Returns the path, ``own_license``, ``similarity``, ``inherited_license``,
    ``inherited_from`` (a directory) and ``license``.  Where several licence
    files of one directory differ, the closest to its template counts.  A
    null or empty text has no notice; a null path inherits nothing.  Repeated
    rows return a row each.  Other columns are ignored.

    Directories, not files, are joined to their ancestors, so a directory
    with very many files is looked up once.
    """
    path = F.col(path_column)
    name, folder = F.regexp_extract(path, r"([^/]*)$", 1), F.regexp_replace(path, r"/?[^/]*$", "")
    keyed = files.select(F.xxhash64(text_column).alias("content"), path.alias("path"), name.alias("name"), folder.alias("folder"), F.col(text_column).alias("text"))
    found = notices(keyed.where("text IS NOT NULL").select("path", "content", "text").withColumn("key", F.struct("path", "content")).select("key", "text"), "key", "text")
    found = found.select(F.col("key.path").alias("path"), F.col("key.content").alias("content"), F.struct("license", "similarity").alias("own"))
    same = lambda a, b: a["path"].eqNullSafe(b["path"]) & (a["content"] == b["content"])
    rows = keyed.drop("text")
    marked = rows.join(found, same(rows, found), "left").select(rows["*"], "own")
    speaking = marked.where(F.col("name").rlike(LICENSE_FILE) & F.col("own").isNotNull())
    speaking = speaking.groupBy(F.col("folder").alias("above")).agg(F.max_by("own.license", F.struct("own.similarity", "own.license")).alias("inherited"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ancestors = marked.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = F.max_by(F.struct("inherited", "above"), F.length("above"))
    inherited = ancestors.join(speaking, "above").groupBy("folder").agg(nearest.alias("near"))
    return marked.join(inherited, "folder", "left").select(
        F.col("path").alias(path_column),
        F.col("own.license").alias("own_license"), F.col("own.similarity").alias("similarity"),
        F.col("near.inherited").alias("inherited_license"), F.col("near.above").alias("inherited_from"),
        F.coalesce("own.license", "near.inherited").alias("license"),
    )
