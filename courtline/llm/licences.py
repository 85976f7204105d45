"""Licence notices in documents, by a trained paragraph classifier.

A logistic regression over word n-grams reads every sentence and tells the
licence families and an unknown class apart.  How sure it must be is set by
held-out sentences that name a licence but are none.  A family counts only if
the sentence also shares most of its telling words with one of the family's
notices.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Usual notices of each family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
    ],
    "creative-commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU Lesser General Public License.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License.",
    ],
}
# Sentences that speak of licences without granting one.
OTHERS = [
    "She renewed her driving licence last week.", "The council refused a license to sell alcohol after midnight.",
    "Copyright law differs from country to country.", "All copyright remains with the authors of the articles.",
    "You need permission from your parents to come along.", "The licence fee pays for public radio.",
    "A fishing license costs ten dollars a year.", "He asked for permission to leave the room.",
    "The redistribution of land began in the spring.", "Their software license expires in March and must be paid again.",
    "The pilot lost her licence under the new rules.", "The work was released under the name of a friend.",
    "License plates are checked at the border.", "No part of this book may be copied without written permission.",
    "The general public was licensed to visit the works on Sundays.", "Poetic license lets the poet bend the facts.",
]
# Names and identifiers of each family, and how a text grants a licence by name.
NAMES = {
    "apache": ["Apache-2.0", "Apache License 2.0", "the Apache Software License"],
    "bsd": ["BSD-3-Clause", "BSD-2-Clause", "the New BSD License", "the 3-Clause BSD License"],
    "creative-commons": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC-ND 4.0", "CC0 1.0", "CC-BY-4.0", "a Creative Commons license"],
    "gpl": ["GPLv2", "GPLv3", "GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "AGPLv3", "the GNU GPL", "the GNU Affero General Public License"],
    "isc": ["the ISC License", "ISC"],
    "mit": ["MIT", "the MIT License", "the MIT licence"],
    "mpl": ["MPL-2.0", "MPL 2.0", "the Mozilla Public License 2.0"],
    "unlicense": ["the Unlicense", "Unlicense"],
}
GRANTS = ["Released under {}.", "Distributed under {}.", "Licensed under {}.", "Text is available under {}.", "This software is made available under {}.",
          "SPDX: {}", "SPDX-License-Identifier: {}", "License: {}", "The code is published under the terms of {}."]
# Sentences of the same forms that grant nothing, or nothing known.
OTHER_NAMES = ["the old bridge", "pressure from the board", "the new rules", "his own name", "a false name", "the counter", "water", "warranty", "MIT researchers",
               "the Apache helicopter", "the general public", "the public record", "the commons", "both names", "review"]
# Words that say nothing about a licence.
COMMON = "a all an and any are as at be by can for from has have in is it its may not of on or that the this to under was with you".split()
FAMILIES = sorted({*NOTICES, *NAMES})


def notices_of(family: str) -> list[str]:
    """Usual notices of a family: its own texts, and its names in every form of grant."""
    return NOTICES.get(family, []) + [grant.format(name) for name in NAMES.get(family, []) for grant in GRANTS]


def _words(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))


def _examples(spark: SparkSession) -> DataFrame:
    """(family, words): all notices and other sentences, whole and in runs of half their length or more."""
    others = OTHERS + [grant.format(name) for name in OTHER_NAMES for grant in GRANTS if "icense" not in grant]
    rows = [(family, text) for family in FAMILIES for text in notices_of(family)] + [(UNKNOWN, text) for text in others]
    pack = F.split(F.lit("\n".join(f"{family}\t{text}" for family, text in rows)), "\n")
    table = spark.range(1).select(F.explode(pack).alias("row")).select(
        F.split("row", "\t")[0].alias("family"), _words(F.split("row", "\t")[1]).alias("all"))
    half = F.greatest(F.floor(F.size("all") / 2).cast("int"), F.least(F.size("all"), F.lit(4)))
    return table.select("family", "all", F.explode(F.sequence(half, F.size("all"))).alias("n")).select(
        "family", "all", "n", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("n") + 1)).alias("start")).select(
        "family", F.slice("all", F.col("start"), F.col("n")).alias("words"))


def train_notice_classifier(spark: SparkSession, features: int = 1 << 14) -> tuple[PipelineModel, list[str], float]:
    """(model, families by class number, least probability of a family).

    A fifth of the examples is held out; the least probability lies above what
    any held-out sentence of the unknown class gets for a family, and is at
    least a half.
    """
    families = [UNKNOWN, *FAMILIES]
    label = F.array_position(F.split(F.lit(",".join(families)), ","), F.col("family")).cast("double") - 1
    examples = _examples(spark).withColumn("label", label).withColumn("held out", F.pmod(F.xxhash64("words"), F.lit(5)) == 0)
    steps = [NGram(n=2, inputCol="words", outputCol="pairs"), HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="f1"),
             HashingTF(numFeatures=features, binary=True, inputCol="pairs", outputCol="f2"),
             VectorAssembler(inputCols=["f1", "f2"], outputCol="features"),
             LogisticRegression(regParam=0.001, maxIter=50, family="multinomial")]
    model = Pipeline(stages=steps).fit(examples.filter("NOT `held out`").coalesce(1))
    scores = vector_to_array("probability")
    wrong = model.transform(examples.filter("`held out` AND label = 0")).agg(
        F.max(F.array_max(F.slice(scores, 2, len(families) - 1)))).first()[0]
    return model, families, max(0.5, wrong or 0.0)


def licence_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_overlap: float = 0.6) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``notice``, ``family``, ``probability`` and ``overlap``.

    Texts are read line by line and sentence by sentence, all of them.
    ``overlap`` is the share of telling words that the sentence has in common
    with the most similar notice of its family, of the shorter of the two.  A
    single word is no notice.  Null or empty texts, and texts without a notice, give no row; repeated sentences
    and rows give one each.
    """
    model, families, least = train_notice_classifier(docs.sparkSession)
    lines = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.explode(F.split(F.col(f"`{text}`"), r"\n|(?<=[.!?;])\s+")).alias("text"))
    scores = vector_to_array("probability")
    best = F.array_max(F.slice(scores, 2, len(families) - 1))
    names = F.split(F.lit(",".join(families)), ",")
    common = F.split(F.lit(",".join(COMMON)), ",")
    # a sentence without any word of a notice could not be confirmed, so the classifier need not see it
    words = sorted({w for family in FAMILIES for text in notices_of(family) for w in re.findall("[a-z]+", text.lower())} - set(COMMON))
    telling = lambda words: F.array_except(words, common)
    scored = (model.transform(lines.withColumn("words", _words(F.col("text")))
                              .filter((F.size("words") > 1) & F.exists("words", lambda w: w.isin(words))))
              .select("doc_id", F.trim("text").alias("notice"), telling(F.col("words")).alias("words"), best.alias("probability"),
                      F.element_at(names, F.array_position(scores, best).cast("int")).alias("family"))
              .filter(F.col("probability") >= least))
    known = _known(docs.sparkSession, telling)
    shared = F.transform(F.col("known"), lambda x: F.size(F.array_intersect(F.col("words"), x)) / F.least(F.size("words"), F.size(x)))
    return (scored.join(F.broadcast(known), "family").withColumn("overlap", F.array_max(shared)).filter(F.col("overlap") >= least_overlap)
            .select("doc_id", "notice", "family", "probability", "overlap"))


def _known(spark: SparkSession, telling) -> DataFrame:
    """(family, known): the telling words of each family's notices; one row a family."""
    rows = F.split(F.lit("\n".join(f"{family}\t{text}" for family in FAMILIES for text in notices_of(family))), "\n")
    return spark.range(1).select(F.explode(rows).alias("row")).groupBy(F.split("row", "\t")[0].alias("family")).agg(
        F.collect_set(telling(_words(F.split("row", "\t")[1]))).alias("known"))
