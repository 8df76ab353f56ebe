"""Find licence statements in text and name their licence family.

A logistic regression over words and word pairs classifies every paragraph
(line) of a document. It learns from short statements of each family and their
shortened forms, from the names of licences alone and in sentences of several
languages, from passages of licence texts, from statements of no listed family,
from everyday sentences, and from every paragraph of the corpus that resembles
none of these statements. The same paragraphs set the probability from which on a
paragraph counts as a statement. A predicted family is reported only if enough
words of one of its statements or names stand in the paragraph, or the paragraph
stands in its text; otherwise the paragraph counts as ``unknown``.

Only words and pairs of the statements and everyday sentences are features, next
to the paragraph's length. So many paragraphs look alike, and those that do are
learned as one example with their number as its weight.

All steps are DataFrame operations and Spark ML transformers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

NONE, UNKNOWN = "none", "unknown"
#: Statements by which texts declare a licence; ``unknown`` holds statements of no listed family.
STATEMENTS = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is available under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the terms of the GNU GPL v3 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "gpl-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "bsd": (
        "Released under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl-2.0": (
        "This file is subject to the terms of the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "Released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    UNKNOWN: (
        "All rights reserved.",
        "Licensed under the terms agreed with the owner.",
        "This work may be used under a commercial license only.",
        "Released under the license in the accompanying file.",
    ),
}
#: Names by which headings and sentences call the licences.
NAMES = {
    "apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0", "Apache-Lizenz 2.0", "licence Apache 2.0", "licencia Apache 2.0"),
    "mit": ("MIT License", "MIT licence", "MIT-Lizenz", "licencia MIT"),
    "gpl-3.0": ("GPLv3", "GPL v3", "GPL-3.0", "GNU General Public License v3.0", "GNU General Public License version 3"),
    "gpl-2.0": ("GPLv2", "GPL v2", "GPL-2.0", "GNU General Public License v2.0", "GNU General Public License version 2"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-Lizenz", "licence BSD", "licencia BSD"),
    "mpl-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-sa": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "cc-by-nc": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "public-domain": ("CC0 1.0", "CC0 1.0 Universal"),
}
SENTENCES = (
    "{}", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "License: {}",
    "Lizenziert unter der {}.", "Veröffentlicht unter der {}.", "Publié sous {}.", "Distribué sous la {}.", "Publicado bajo la {}.",
)
_NO_WARRANTY = "IN NO EVENT SHALL THE {} BE LIABLE FOR ANY "
#: Texts of licences, and the notices that longer licences ask for in every file.
TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
        "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
        + _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS") + "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
        "THE SOFTWARE."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY "
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
        "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        + _NO_WARRANTY.format("COPYRIGHT HOLDER OR CONTRIBUTORS") + "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
        "CONSEQUENTIAL DAMAGES"
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "gpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
}
#: Everyday sentences that speak of no licence, so that common words alone never look like one.
PLAIN = (
    "the cat sat on the mat", "She left the house early and walked to the station.", "It was raining on the day of the fair.",
    "What did you have for lunch?", "The children of the village played in the square until it was dark.", "He did not answer.",
    "Our train was late, so we missed the start of the film.", "This is the best soup I have had in years.", "Version 2 is faster.",
    "Add the flour, the eggs and a cup of milk.", "Chapter 3", "You may park the car behind the building.", "See you on Monday!",
    "The work on the bridge will be done by the end of the year.", "All of them laughed.", "A list of the names is on the wall.",
    "Under the old tree there was a bench.", "With a bit of luck we will be home by 4.", "The terms of the peace were hard.",
    "Sales rose by 3.0 percent in the first quarter.", "No part of the garden was in the sun.", "Page 2 of 10", "Read more",
    "The public was not allowed into the domain of the king.", "Use a sharp knife for this.", "His rights were taken from him.",
    "The software is slow today.", "International flights leave from the other hall.", "General Miller was 60 years old.",
    "Der Hund liegt unter dem Tisch.", "Wir haben das Buch in der Schule gelesen.", "Am Abend wird es kalt.", "Das ist nicht von mir.",
    "Le train part à huit heures.", "Elle est sous la pluie depuis ce matin.", "Il y a du pain sur la table.", "Je ne sais pas.",
    "La casa está en la calle de la iglesia.", "El perro duerme bajo la mesa.", "No lo sé.", "Mañana vamos a la playa con los niños.",
)
#: Languages of the sentences; their commonest words tell nothing about licences, not even the German "mit".
LANGUAGES = ("english", "german", "french", "spanish")
#: Texts are learned in passages of so many words, as their line breaks differ.
PASSAGE = 12
#: All corpus paragraphs together weigh at most as much as so many examples, so that statements count in a corpus of any size.
CORPUS_WEIGHT = 4_000
#: Share of corpus paragraphs without a licence that may still be called one.
FALSE_ALARMS = 0.001
LEAST_SHARE = 0.7


def _words(text: Column) -> Column:
    """Lower-case words; marks inside names such as ``CC-BY`` separate words, points inside versions do not."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), "")


def _once(value: Column) -> Column:
    """The value as a generator, which Spark evaluates once however often later steps refer to it."""
    return F.explode(F.array(value))


def _terms(words: Column) -> Column:
    """The words, the pairs of neighbouring words, and the power of two below the number of words."""
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(words, after, lambda a, b: F.concat_ws(" ", a, b)), lambda x: x.contains(" "))
    return F.concat(words, pairs, F.array(F.concat(F.lit("#"), F.floor(F.log2(F.size(words))).cast("string"))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, line, words`` of every line that has words, numbered from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", "line", _once(_words(F.col("line"))).alias("words")).where("size(words) > 0")


def _labelled(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "family string, line string").select("family", _words(F.col("line")).alias("words"))


def _statements(spark: SparkSession) -> DataFrame:
    return _labelled(spark, [(family, text) for family, texts in STATEMENTS.items() for text in texts])


def _statement_shares(spark: SparkSession) -> dict[str, Column]:
    """For each family, how much of one of its statements or names column ``words`` holds, or of ``words`` its text holds."""
    known: dict[str, list[Column]] = {}
    names = _labelled(spark, [(family, name) for family, names in NAMES.items() for name in names])
    for row in _statements(spark).union(names).collect():
        wanted = sorted(set(row.words))
        share = F.size(F.array_intersect(F.array(*map(F.lit, wanted)), "words")) / len(wanted)
        known.setdefault(row.family, [F.lit(0.0)]).append(share)
    for row in _labelled(spark, list(TEXTS.items())).collect():
        text = F.array(*map(F.lit, sorted(set(row.words))))
        # A few words prove nothing; they could stand in any text.
        inside = F.size(F.array_intersect("words", text)) / F.greatest(F.size(F.array_distinct("words")), F.lit(PASSAGE // 2))
        whole = F.size(F.array_intersect(text, "words")) / len(set(row.words))
        known[row.family] += [inside, whole]
    return {family: F.greatest(*shares) for family, shares in known.items()}


def _names_licence() -> Column:
    return F.exists("words", lambda x: x.rlike("^(licen[sc]|copyright|copyleft|spdx)"))


def _telling_words(spark: SparkSession) -> list[str]:
    """Words of statements, names and texts that everyday sentences rarely hold."""
    said = _statements(spark).union(_labelled(spark, [(family, x) for family, names in NAMES.items() for x in names]))
    everyday = _labelled(spark, [(NONE, line) for line in PLAIN])
    words = said.union(_labelled(spark, list(TEXTS.items()))).select(F.explode("words").alias("word"))
    rare = words.distinct().join(everyday.select(F.explode("words").alias("word")), "word", "left_anti")
    common = {word for language in LANGUAGES for word in StopWordsRemover.loadDefaultStopWords(language)}
    return sorted({row.word for row in rare.collect()} - common)


def _like_statement(spark: SparkSession) -> Column:
    """Whether column ``words`` speaks of a licence or holds most words of some statement, telling ones among them."""
    telling = F.arrays_overlap("words", F.array(*map(F.lit, _telling_words(spark))))
    return _names_licence() | (telling & (F.greatest(*_statement_shares(spark).values()) >= LEAST_SHARE))


class LicenceModel:
    """The trained classifier with its class names and calibrated threshold."""

    def __init__(self, model: LogisticRegressionModel, classes: list[str], threshold: float) -> None:
        self.model, self.classes, self.threshold = model, classes, threshold

    def scored(self, lines: DataFrame) -> DataFrame:
        """Replace ``features`` by the probability of each class, in the order of ``classes``."""
        kept = [name for name in lines.columns if name != "features"]
        return self.model.transform(lines).select(*kept, _once(vector_to_array("probability")).alias("chances"))


def _told(spark: SparkSession) -> DataFrame:
    """``family, words`` of all examples that do not come from the corpus."""
    # Each statement also counts without any one run of up to a third of its words.
    said = _statements(spark).union(_labelled(spark, [(NONE, line) for line in PLAIN]))
    shorter = said.select("family", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("from"), "words").select(
        "family", "from", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), F.floor(F.size("words") / 3)).cast("int"))).alias("gone")
    ).select("family", F.filter("words", lambda x, i: (i + 1 < F.col("from")) | (i + 1 >= F.col("from") + F.col("gone"))).alias("words"))
    named = _labelled(spark, [(family, x.format(name)) for family, names in NAMES.items() for name in names for x in SENTENCES])
    passages = _labelled(spark, list(TEXTS.items())).select("family", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words")), lambda at: F.slice("words", at, PASSAGE)
    )).alias("words")).where(F.size("words") >= PASSAGE // 2)
    return shorter.where("size(words) > 0").union(named).union(passages).union(_labelled(spark, list(TEXTS.items())))


def _threshold(unlike: DataFrame, total: int) -> float:
    """The least probability, in thousandths from 0.5 to 0.95, that at most ``FALSE_ALARMS`` of the ``total`` paragraphs reach."""
    step = F.floor((1 - F.col("chances")[0]) * 1000).cast("int")
    alarms = {row.step: row.n for row in unlike.groupBy(step.alias("step")).agg(F.sum("n").alias("n")).where("step >= 500").collect()}
    reached, step = sum(n for at, n in alarms.items() if at >= 950), 950
    while step > 500 and reached + alarms.get(step - 1, 0) <= FALSE_ALARMS * total:
        step -= 1
        reached += alarms.get(step, 0)
    return step / 1000


def train_licence_model(docs: DataFrame) -> tuple[LicenceModel, DataFrame]:
    """Learn from the statements and from all paragraphs of the documents that resemble none.

    Also returns ``doc_id, paragraph, line, features`` of all paragraphs, which are stored so that texts are taken apart once.
    """
    spark, classes = docs.sparkSession, [NONE, *STATEMENTS]
    told = _told(spark).select("family", _terms(F.col("words")).alias("terms")).coalesce(4).persist()
    lengths = {f"#{power}" for power in range(32)}
    vocabulary = sorted(lengths | {row.term for row in told.select(F.explode("terms").alias("term")).distinct().collect()})
    terms = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    terms.setBinary(True).setMinTF(1.0)
    found = paragraphs(docs).select("doc_id", "paragraph", "line", _like_statement(spark).alias("like"), _terms(F.col("words")).alias("terms"))
    lines = write_parquet(terms.transform(found).drop("terms"), new_location(spark, "licence-paragraphs"))
    unlike = lines.where("not like").groupBy("features").agg(F.count("*").alias("n")).persist()
    total = unlike.agg(F.sum("n")).first()[0] or 0
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    examples = terms.transform(told).select(label.cast("double").alias("label"), "features", F.lit(1.0).alias("weight")).union(
        unlike.select(F.lit(0.0), "features", F.col("n") * min(1.0, CORPUS_WEIGHT / max(1, total)))
    )
    model = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False, family="multinomial", weightCol="weight").fit(examples)
    trained = LicenceModel(model, classes, 0.5)
    trained.threshold = _threshold(trained.scored(unlike), total)
    unlike.unpersist()
    told.unpersist()
    return trained, lines.drop("like")


def licence_statements(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, statement_share``: one row for each licence statement.

    Paragraphs are lines, numbered from 0. ``family`` is ``unknown`` where no
    listed family is likely enough or confirmed by its statements. Null, empty
    and blank texts have no statements. ``doc_id`` must be unique and not null.
    """
    spark, (model, lines) = docs.sparkSession, train_licence_model(docs)
    best = F.array_max(F.transform(F.slice("chances", 2, len(model.classes) - 1), lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    names = F.array(*map(F.lit, model.classes[1:]))
    found = model.scored(lines).where(1 - F.col("chances")[0] >= model.threshold)
    found = found.select("*", _once(_words(F.col("line"))).alias("words")).withColumn("best", best)
    found = found.withColumn("guess", F.element_at(names, F.col("best.i") + 1))
    shares = _statement_shares(spark)
    own = F.coalesce(*[F.when(F.col("guess") == family, share) for family, share in shares.items()])
    found = found.withColumn("statement_share", own)
    sure = (F.col("best.p") >= 0.5) & (F.col("statement_share") >= LEAST_SHARE)
    return found.select(
        "doc_id", "paragraph", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"),
        (1 - F.col("chances")[0]).alias("probability"), "statement_share",
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return licence_statements(spark.read.parquet(f"{base_dir}/documents.parquet"))
