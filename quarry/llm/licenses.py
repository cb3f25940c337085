"""License scans by diagonal voting.

All rolling word 3-grams of the texts are joined to their places in license templates.  Matches with
the same offset between text and template lie on one diagonal; a full diagonal is a verbatim copy.
Neighbouring diagonals are merged, which bridges inserted and missing words.  The words of each match are compared with
the template's, and a merged span counts if it holds enough of them.  Licenses of one family share most of their wording, so
of the notices that cover the same words only the best covered one counts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license on their own, wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices that are recognised with small changes.  The GNU licenses name their version before the license, after it or later on.
NOTICES = {
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license version": "lgpl",
    "licensed under the gnu affero general public license version": "agpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu library general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "of the gnu general public license as published by": "gpl",
    "of the gnu lesser general public license as published by": "lgpl",
    "of the gnu library general public license as published by": "lgpl",
    "of the gnu affero general public license as published by": "agpl",
    "subject to the terms of the mozilla public license version": "mpl",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under a creative commons attribution sharealike international license": "cc-by-sa",
    "licensed under a creative commons attribution international license": "cc-by",
    "licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: The terms of licenses that are usually copied in full.
TERMS = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
    is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the Software.""": "mit",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
}

#: License identifiers as they stand after "SPDX-License-Identifier:", up to their version.
IDENTIFIERS = {"MIT": "mit", "Apache-2.0": "apache-2", "GPL": "gpl", "LGPL": "lgpl", "AGPL": "agpl", "MPL": "mpl", "BSD": "bsd", "ISC": "isc",
               "Unlicense": "unlicense", "CC-BY-4.0": "cc-by", "CC-BY-3.0": "cc-by", "CC-BY-SA": "cc-by-sa", "CC-BY-NC": "cc-by-nc"}

TEMPLATES = NOTICES | TERMS | {f"SPDX-License-Identifier: {name}": label for name, label in IDENTIFIERS.items()}


def words_of(text: Column | str) -> Column:
    """Runs of 0-9, letters and characters beyond ASCII, with A-Z lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    # lower() maps two characters beyond ASCII (Kelvin sign, dotted capital I) to ASCII letters.
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.when(text.contains("\u212A") | text.contains("\u0130"), F.translate(text, upper, lower)).otherwise(F.lower(text))
    return F.regexp_extract_all(F.coalesce(plain, F.lit("")), F.lit(WORD), F.lit(0))


def _grams(words: str) -> Column:
    rest = [F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0))) for k in range(1, GRAM)]
    return F.arrays_zip(F.col(words).alias("a"), *[r.alias(f"a{k}") for k, r in enumerate(rest)])


def _hashed(gram: str) -> Column:
    return F.xxhash64(f"{gram}.a", *[f"{gram}.a{k}" for k in range(GRAM - 1)])


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """The places of every 3-gram in the templates: key (its hash), gram (its words), place, template, grams (in the template), label, phrase."""
    rows = [F.struct(F.lit(n).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(n < len(phrases)).alias("phrase"))
            for n, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    short = [t for t in [*phrases, *notices] if len(re.findall("[0-9A-Za-z]+", t)) < GRAM]
    if short:
        raise ValueError(f"templates need {GRAM} words: {short}")
    return (spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words_of("text"))
            .withColumn("grams", F.size("words") - GRAM + 1)
            .select("template", "label", "phrase", "grams", F.posexplode(_grams("words")).alias("place", "gram"))
            .where("place < grams").withColumn("key", _hashed("gram")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = TEMPLATES,
                  coverage: float = 0.8, gap: int = 2) -> DataFrame:
    """Find license phrases and notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row per row of ``docs``, repeated ones too:
    doc_id, n_words, n_base (verbatim places of ``phrases``), first_word and last_word (smallest and
    largest start of one, in words from 0; else null), base_labels (their labels), labels (with those of
    notices that share ``coverage`` or more of their words with the text, counted over the longer of notice and span, and no
    less than others at the same words; both distinct, sorted, comma-joined) and score (the largest such share among the labels, 0 without any).  Diagonals up to
    ``gap`` words apart are merged.  Null and empty texts have no words and no labels; an empty table gives an empty result.  Texts
    are scanned whole, whatever their length.
    """
    templates = F.broadcast(template_grams(docs.sparkSession, phrases, notices).withColumnRenamed("gram", "wanted"))
    matches = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of("text").alias("words"))
               .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_grams("words")).alias("at", "gram"))
               .join(templates, (_hashed("gram") == F.col("key")) & (F.col("gram") == F.col("wanted")), "left")
               .where("template is not null or at is null or at = 0"))
    text = ["row", "doc_id", "n_words"]
    template = ["template", "label", "phrase", "grams"]
    diagonals = (matches.groupBy(*text, *template, (F.col("at") - F.col("place")).alias("start"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("from"), F.max("at").alias("to")))
    one = Window.partitionBy("row", "template").orderBy("start")
    away = F.col("start") - F.lag("start").over(one)
    held = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + GRAM - 1))))
    spans = (diagonals.withColumn("new", F.when(away <= gap, 0).otherwise(1)).withColumn("span", F.sum("new").over(one))
             .withColumn("exact", F.col("phrase") & (F.size("places") == F.col("grams")))
             .groupBy(*text, *template, "span")
             .agg(F.coalesce(F.size(held) / (F.greatest("grams", F.max("to") - F.min("from") + 1) + GRAM - 1), F.lit(0.0)).alias("covered"), F.count_if("exact").alias("found"),
                  F.min(F.when(F.col("exact"), F.col("start"))).alias("first"), F.max(F.when(F.col("exact"), F.col("start"))).alias("last"),
                  F.min("from").alias("from"), F.max("to").alias("to"))
             .withColumn("notice", F.coalesce(~F.col("phrase") & (F.col("covered") >= coverage), F.lit(False))))
    notices_found = Window.partitionBy("row", "notice").orderBy("from", "to")
    reached = F.max("to").over(notices_found.rowsBetween(Window.unboundedPreceding, -1))
    spans = (spans.withColumn("apart", F.when(F.col("from") <= reached, 0).otherwise(1)).withColumn("spot", F.sum("apart").over(notices_found))
             .withColumn("notice", F.col("notice") & (F.col("covered") == F.max("covered").over(Window.partitionBy("row", "notice", "spot")))))
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    base = F.col("found") > 0
    return (spans.groupBy(*text)
            .agg(F.sum("found").alias("n_base"), F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
                 labels(base).alias("base_labels"), labels(base | F.col("notice")).alias("labels"),
                 F.coalesce(F.max(F.when(base, 1.0).when(F.col("notice"), F.col("covered"))), F.lit(0.0)).alias("score"))
            .drop("row"))
