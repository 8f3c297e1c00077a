"""Finding the licence that each file of a source tree is under.

Licences are stated in one line, in a header of several lines, or by their full text. So every line of a file is
compared with the usual one-line notices, and every passage worded like a licence, or the whole file if it is a licence
file, with the standard headers and full texts in ``licence_texts``: always by the cosine of the TF-IDF vectors. A file
that states no licence is under that of the nearest directory above it that has a licence file.

All of it is joins and groupings over terms, lines and directories. Only lines are compared that share enough terms
with the notices to come near any of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint

#: Notices by SPDX licence id.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Words too common to tell a notice from other text.
STOP = ("a", "by", "code", "file", "in", "is", "of", "source", "terms", "the", "this", "to", "under", "use", "work")
MIN_COSINE = 0.7
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
#: Names that only a licence's text has, unlike ``license_check.py``.
LICENCE_TEXT = (r"(?i)(^|/)(licen[cs]e|copying)([-_]([^/.]|\.(?=\d))*)?"
                r"(\.(txt|md|rst|html?|lesser|mit|bsd|apache|l?gpl|\d+))*$")
#: Standard headers (``<licence>.header.txt``) and full texts (``<licence>.txt``).
TEXTS = Path(__file__).with_name("licence_texts")
#: Every one of those texts has one of these words.
TELLING = "(?i)licen[cs]e|copyright"
#: Lines of a passage have no more than this many other lines between them.
MAX_GAP = 3


def _plain(text: Column) -> Column:
    # "by" is part of a licence's name where it is in capitals
    return F.lower(F.replace(text, F.lit("CC BY"), F.lit("ccby")))


def _words(text: Column) -> Column:
    return F.filter(F.split(_plain(text), "[^a-z0-9]+"), lambda t: (t != "") & ~t.isin(*STOP))


def _once(value: Column) -> Column:
    # Later filters are not moved below an explode, where they would compute the value again for each use.
    return F.explode(F.array(value))


def term_weights(files: DataFrame) -> DataFrame:
    """``(term, weight)`` of every term in ``files(path, text)``, and of the empty term, which stands for unseen ones.

    The fewer of all lines have a term, the more it weighs. No weight is below 1.
    """
    lines = files.select(F.explode(F.split("text", "\n")).alias("line"))
    n_lines = files.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    has = (lines.select(F.explode(F.array_distinct(F.split(_plain(F.col("line")), "[^a-z0-9]+"))).alias("term"))
           .groupBy("term").agg(F.count("*").alias("has")).where(F.col("term") != ""))
    unseen = files.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(0).cast("bigint").alias("has"))
    return has.union(unseen).select("term", (F.log((n_lines + 1) / (F.col("has") + 1)) + 1).alias("weight"))


def template_vectors(templates: DataFrame, weights: DataFrame) -> DataFrame:
    """``(template, licence, term, part)``: the terms of ``templates(template, licence, text)``.

    A text's terms, each times its ``part`` and its count there, add up to the cosine times the length of the text's
    vector.
    """
    unseen = weights.where("term = ''").select(F.col("weight").alias("unseen"))
    terms = (templates.select("template", "licence", F.explode(_words(F.col("text"))).alias("term"))
             .groupBy("template", "licence", "term").agg(F.count("*").alias("n"))
             .join(weights, "term", "left").crossJoin(F.broadcast(unseen))
             .withColumn("weight", F.coalesce("weight", "unseen")))
    size = F.sqrt(F.sum((F.col("n") * F.col("weight")) ** 2).over(Window.partitionBy("template")))
    return terms.select("template", "licence", "term", "weight", (F.col("n") * F.col("weight") ** 2 / size).alias("part"))


def hopeful_lines(files: DataFrame, notices: DataFrame) -> DataFrame:
    """``(path, number, terms)`` of the lines that can come near one of the ``notices``, given by their vectors.

    The dot products are exact. Of a line's length only a lower bound is known here: terms that no notice has weigh 1
    at least.
    """
    weight, parts = {}, {}
    for r in notices.collect():  # a few dozen terms
        weight[r.term] = r.weight
        parts.setdefault(r.template, {})[r.term] = r.part

    def total(terms: Column, values: dict[str, float]) -> Column:
        known = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
        return F.aggregate(terms, F.lit(0.0), lambda a, t: a + F.coalesce(F.try_element_at(known, t), F.lit(0.0)))

    shared = F.col("shared")
    dot = F.greatest(*(total(shared, v) for v in parts.values()))
    least = total(shared, {t: w * w for t, w in weight.items()}) + F.size("terms") - F.size(shared)
    return (files.select("path", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .where(_plain(F.col("line")).rlike("(?<![a-z0-9])(" + "|".join(sorted(weight)) + ")(?![a-z0-9])"))
            .select("path", "number", _once(_words(F.col("line"))).alias("terms"))
            .select("path", "number", "terms", _once(F.filter("terms", lambda t: t.isin(*weight))).alias("shared"))
            .where(dot >= F.sqrt(least) * (MIN_COSINE - 1e-9)).select("path", "number", "terms"))


def nearest_templates(texts: DataFrame, vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """``(path, licence, cosine)`` for every pair of ``texts(path, number, terms)`` and a template near enough."""
    terms = checkpoint(texts.select("path", "number", F.explode("terms").alias("term"))
                       .groupBy("path", "number", "term").agg(F.count("*").alias("n")).join(weights, "term"))
    sizes = terms.groupBy("path", "number").agg(F.sqrt(F.sum((F.col("n") * F.col("weight")) ** 2)).alias("size"))
    return (terms.drop("weight").join(F.broadcast(vectors), "term").groupBy("path", "number", "template", "licence")
            .agg(F.sum(F.col("n") * F.col("part")).alias("dot")).join(sizes, ["path", "number"])
            .select("path", "licence", F.round(F.col("dot") / F.col("size"), 9).alias("cosine"))
            .where(F.col("cosine") >= MIN_COSINE))


def licence_passages(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(path, number, terms)`` of what to compare with ``templates(template, licence, text)``: licence files as a
    whole, and of other files each passage worded like a template.

    A line belongs to a passage if at least half of its word triples stand in a template, wherever its text wraps.
    """
    def all_words(text: Column) -> Column:
        return F.filter(F.split(_plain(text), "[^a-z0-9]+"), lambda t: t != "")

    def triples(words: str) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - 2),
                                     lambda i: F.array_join(F.slice(words, i, 3), " "))).alias("triple")

    known = templates.select(_once(all_words(F.col("text"))).alias("words")).select(triples("words")).distinct()
    is_text = F.coalesce(F.col("path").rlike(LICENCE_TEXT), F.lit(False))
    others = files.where(~is_text & F.col("text").rlike(TELLING)).select("path", "text")
    lines = (others.select("path", F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .select("path", "number", _once(all_words(F.col("line"))).alias("words")).where(F.size("words") > 2))
    alike = (lines.select("path", "number", (F.size("words") - 2).alias("n"), triples("words"))
             .join(F.broadcast(known), "triple").groupBy("path", "number", "n").agg(F.count("*").alias("shared"))
             .where(F.col("shared") * 2 >= F.col("n")))
    in_file = Window.partitionBy("path").orderBy("number")
    begins = F.coalesce(F.col("number") - F.lag("number").over(in_file) > MAX_GAP + 1, F.lit(True)).cast("int")
    passages = (alike.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_file))
                .groupBy("path", "passage").agg(F.collect_list("number").alias("numbers")))
    worded = (others.join(passages, "path").select("path", "passage", "numbers", _once(F.split("text", "\n")).alias("lines"))
              .select("path", "passage", F.array_join(F.transform("numbers", lambda n: F.get("lines", n)), "\n").alias("text")))
    whole = files.where(is_text).select("path", F.lit(0).cast("bigint").alias("passage"), "text")
    return worded.union(whole).select("path", F.col("passage").alias("number"), _words(F.col("text")).alias("terms"))


def licences_stated(files: DataFrame) -> DataFrame:
    """``(path, licence, cosine)`` of the best notice, header or full text in each of ``files(path, text)`` with one.

    Of equally good ones the first licence id counts.
    """
    spark = files.sparkSession
    weights = checkpoint(term_weights(files))
    notices = checkpoint(template_vectors(_table(spark, NOTICES), weights))
    texts = checkpoint(_table(spark, [(p.name.removesuffix(".txt").removesuffix(".header"), p.read_text("utf-8"))
                                      for p in sorted(TEXTS.glob("*.txt"))]))
    near = nearest_templates(hopeful_lines(files, notices), notices, weights).union(
        nearest_templates(licence_passages(files, texts), checkpoint(template_vectors(texts, weights)), weights))
    return (near.groupBy("path").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("best"))
            .select("path", "best.licence", (-F.col("best.c")).alias("cosine")))


def _table(spark: SparkSession, templates: Iterable[tuple[str, str]]) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(i).alias("template"), F.lit(licence).alias("licence"), F.lit(text).alias("text"))
        for i, (licence, text) in enumerate(templates)))).alias("x")).select("x.*")


def scan_licences(files: DataFrame) -> DataFrame:
    """``(path, licence, origin, cosine)`` for every row of ``files(path, text)``.

    ``origin`` is ``notice`` for a licence that the file itself states, ``directory`` for an inherited one, and NULL,
    like the licence, where there is neither. A directory with several licence files has the first licence id of
    theirs; if none of them is a known licence, nothing is inherited from it or from above. Files without a path get no
    licence.
    """
    found = checkpoint(licences_stated(files))
    folder = F.regexp_replace("path", "[^/]*$", "")
    owners = (files.where(F.col("path").rlike(LICENCE_FILE)).select("path").join(found, "path", "left")
              .where(F.col("licence").isNotNull() | F.col("path").rlike(LICENCE_TEXT)).groupBy(folder.alias("above"))
              .agg(F.min("licence").alias("inherited")))
    depth = owners.agg(F.max(F.size(F.split("above", "/")))).first()[0] or 0
    parts = F.slice(F.split("folder", "/"), 1, depth)
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    nearest = (files.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
               .withColumn("above", F.explode(above) if depth else F.lit(""))
               .join(owners, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above"), "inherited"))["inherited"].alias("inherited")))
    return (files.select("path", folder.alias("folder")).join(found, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "inherited").alias("licence"),
                    F.when(F.col("licence").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
                    .alias("origin"), "cosine"))
