"""Finds licence notices in files and passes them on to the files below their directory.

Files are compared with licence templates by the cosine of their TF-IDF
vectors: single lines with one-line notices, paragraphs with those and with the
standard headers, whole files and their opening comments with the full licence
texts. Only lines with a distinctive word of a notice can reach the threshold,
so those alone are weighed. An SPDX tag is taken at its word. A notice in a
licence file (LICENSE, COPYING, NOTICE, ...) covers its directory: a file
without a notice of its own takes that of the nearest directory above it that
has one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwise.llm.bounded import broadcast_if_small
from listwise.operators.joins import lookup
from listwise.session import checkpoint_root

MIN_COSINE = 0.7
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|copyright|notice|unlicense)\b"
# Usual one-line notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "GPL-2.0": "This program is free software under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_GNU = ("This {0} is free software{1} you can redistribute it and/or modify\nit under the terms of the GNU {2}General "
        "Public License as published by the Free Software Foundation, either version {3} of the License, or (at your "
        "option) any later version.")
_CC = "Creative Commons {0} 4.0 International"
# Titles of licences, and of the standard headers the paragraph that names the licence.
HEADERS = [
    ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors\nmay be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("GPL-2.0", _GNU.format("program", ";", "", 2)),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("GPL-3.0", _GNU.format("program", ":", "", 3)),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", 2.1)),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("LGPL-3.0", _GNU.format("library", ":", "Lesser ", 3)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero ", 3)),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
]
TEXTS = Path(__file__).parent / "license_texts"
# Every header and licence text has one of these words.
NAMING = r"(?i)licen[cs]e|copyright"
TAG = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
# Lines without a letter or digit part paragraphs, and so does the end of a comment of marked lines.
MARK = r"[ \t]*(?:#|//|--|;|%|\*)"
COMMENT_END = rf"(?m)^({MARK}[^\n]*)\n(?!{MARK})"
GAP = r"\n[^\p{L}\p{N}\n]*\n"
OPENING_COMMENT = (r"\A(?:#![^\n]*\n)?\s*(/\*(?s:.*?)\*/|<!--(?s:.*?)-->|"
                   r"(?:[ \t]*+(?:(?:#|//|--|;|%)[^\n]*+)?+(?:\n|\z))++)")
LINE, PARAGRAPH, WHOLE = 0, 1, 2


def license_templates() -> list[tuple[str, str]]:
    """SPDX identifier and text of the usual notices, headers and full licence texts."""
    return [*NOTICES.items(), *HEADERS, *((p.stem, p.read_text()) for p in sorted(TEXTS.glob("*.txt")))]


def _words(text: Column) -> Column:
    """The distinct lower-cased words, numbers with their points."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}.]+|\.(?=[^\p{N}]|$)")
    return F.array_distinct(F.filter(parts, lambda w: w != ""))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _passages(files: DataFrame) -> DataFrame:
    """path, kind, place and words of the paragraphs, the opening comment and the whole of files that
    may hold a header or a licence text."""
    text = F.regexp_replace(F.regexp_replace("text", r"\r\n?", "\n"), COMMENT_END, "$1\n\n")
    paragraphs = F.filter(F.split(text, GAP), lambda p: p.rlike(NAMING))
    passages = F.concat(
        F.transform(paragraphs, lambda p: F.struct(F.lit(PARAGRAPH).alias("kind"), p.alias("text"))),
        F.array(*(F.struct(F.lit(WHOLE).alias("kind"), t.alias("text"))
                  for t in (F.col("text"), F.regexp_extract("text", OPENING_COMMENT, 1)))))
    return (files.where(F.col("text").rlike(NAMING))
            .select("path", F.posexplode(passages).alias("place", "passage"))
            .select("path", "passage.kind", "place", _words(F.col("passage.text")).alias("words")))


def find_notices(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """path, license and similarity of the part of each file that is most like a template.

    Templates of one line are compared with lines and paragraphs, those of one
    paragraph with paragraphs, longer ones with whole files and their opening
    comments. Inverse document frequencies count the lines of all files. A word
    that no template has weighs as much as the templates' rarest. Files without
    such a part or an SPDX tag are left out.
    """
    lines = files.select("path", F.posexplode_outer(F.split("text", "\n")).alias("place", "of_line"))
    lines = lines.select("path", F.lit(LINE).alias("kind"), "place", _words(F.col("of_line")).alias("words"))
    body = F.trim("text")
    kinds = (F.when(body.rlike(GAP), F.array(F.lit(WHOLE))).when(body.contains("\n"), F.array(F.lit(PARAGRAPH)))
             .otherwise(F.array(F.lit(LINE), F.lit(PARAGRAPH))))
    terms = templates.select("license", F.xxhash64("license", "text").alias("template"), kinds.alias("kinds"),
                             F.explode(_words(F.col("text"))).alias("word")).distinct().checkpoint()
    vocabulary = [r["word"] for r in terms.select("word").distinct().collect()]
    counted = (lines.select(F.explode_outer("words").alias("word"))
               .groupBy(F.when(F.col("word").isin(vocabulary), F.col("word")).alias("word"))
               .agg(F.count("*").alias("lines")).checkpoint())
    total = counted.agg(F.sum("lines")).first()[0] or 1
    weights = (terms.select("word").distinct().join(counted, "word", "left")
               .select("word", F.log((F.lit(total) + 2) / (F.coalesce("lines", F.lit(0)) + 1))
                       .alias("weight")).checkpoint())
    rarest = weights.agg(F.max("weight")).first()[0] or 1.0
    weighed = terms.join(weights, "word")
    by_template = Window.partitionBy("template")
    # Words whose share of a template, with all commoner ones, stays under the threshold can't do alone.
    share = (F.sum(F.col("weight") ** 2).over(by_template.orderBy("weight", "word"))
             / F.sum(F.col("weight") ** 2).over(by_template))
    distinctive = [r["word"] for r in weighed.where(F.array_contains("kinds", LINE)).withColumn("share", share)
                   .where(F.col("share") >= min_cosine ** 2 - 1e-9).select("word").distinct().collect()]
    likely = (lines.where(F.exists("words", lambda w: w.isin(distinctive))).union(_passages(files))
              .select("path", "kind", "place", F.explode("words").alias("word")).checkpoint())
    lengths = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
                                              F.least(F.count("*"), F.lit(2)).alias("least"))
    of_word = (weighed.join(lengths, "template").withColumn("kind", F.explode("kinds"))
               .groupBy("word", "kind", "weight")
               .agg(F.collect_list(F.struct("license", "template", "least",
                                            (F.col("weight") / F.col("length")).alias("part"))).alias("parts")))
    own = F.coalesce("weight", F.lit(rarest))
    passage = ["path", "kind", "place"]
    # One word alone, such as the name of a university, is no notice unless the template is one word.
    dots = (likely.join(F.broadcast(of_word), ["word", "kind"])
            .select(*passage, "weight", F.explode("parts").alias("part"))
            .groupBy(*passage, "part.license", "part.template")
            .agg(F.sum(F.col("weight") * F.col("part.part")).alias("dot"),
                 (F.count("*") >= F.max("part.least")).alias("enough")).where("enough"))
    norms = (likely.join(F.broadcast(weights), "word", "left")
             .groupBy(*passage).agg(F.sqrt(F.sum(own ** 2)).alias("norm")))
    tag = F.regexp_extract("text", TAG, 1)
    tagged = (files.where(F.col("text").contains("SPDX-License-Identifier:"))
              .select("path", tag.alias("license"), F.lit(1.0).alias("similarity")).where("license != ''"))
    best = F.max(F.struct("similarity", F.col("license").alias("license")))
    return (dots.join(norms, passage)
            .select("path", "license", F.round(F.col("dot") / F.col("norm"), 6).alias("similarity"))
            .where(F.col("similarity") >= min_cosine).unionByName(tagged)
            .groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.similarity"))


def scan_licenses(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every file's path and other columns but text, with license, similarity and declared_in.

    ``files`` has path (parts separated by /) and text, ``templates`` license
    and text. ``declared_in`` is the file with the notice: the file itself, or
    a licence file of the nearest directory above (of several the most similar,
    then the last by path). Files that no notice covers have nulls, and so do
    rows with a null path. Repeated paths count as one file's parts.
    """
    checkpoint_root(files.sparkSession)
    names = [n for n in files.columns if n not in ("text", "license", "similarity", "declared_in")]
    notices = find_notices(files.where(F.col("path").isNotNull()), templates, min_cosine).checkpoint()
    declared = (notices.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILES))
                .groupBy(_directory(F.col("path")).alias("above"))
                .agg(F.max(F.struct("similarity", "path", "license")).alias("notice")).checkpoint())
    folders = files.select(_directory(F.col("path")).alias("folder")).distinct().where("folder is not null")
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/")
                               .alias("above")))).alias("up")).select("folder", "up.*")
    nearest = (above.join(broadcast_if_small(declared), "above").groupBy(F.col("folder").alias("_folder"))
               .agg(F.max(F.struct("depth", "notice")).alias("_up"))
               .select("_folder", F.col("_up.notice").alias("_above")))
    own = notices.select(F.col("path").alias("_path"), F.struct("similarity", "path", "license").alias("_own"))
    rows = files.select(names).withColumn("_in", _directory(F.col("path")))
    notice = F.coalesce("_own", "_above")
    return (lookup(rows.join(own, F.col("path") == F.col("_path"), "left"), "_in", nearest, "_folder")
            .select(*names, notice["license"].alias("license"), notice["similarity"].alias("similarity"),
                    notice["path"].alias("declared_in")))
