import random
import re

import pytest

from quarry.llm.licenses import NOTICES, PHRASES, TERMS, scan_licenses


def places(text):
    """Every start of a phrase among the text's words, by trying each place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def test_base_places_equal_brute_force(spark):
    rng = random.Random(8)
    pool = "under the mit license apache version 2 cc by nc under the MIT license, Apache License Version 2 CC-BY-NC é K İ".split()
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 400))) for _ in range(150)]  # invented texts
    texts += [None, "", "cc", "cc by", "CC BY—NC", "\u212Aby nc", "cc by n\u212A", "cc b\u0130 nc", "cc by nc cc by nc", "under_the+MIT\nlicense", "under the mıt license", texts[0], texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words, base = places(text)
        r = found[n]
        assert (r["n_words"], r["n_base"]) == (words, len(base)), text
        assert (r["first_word"], r["last_word"]) == ((base[0][0], base[-1][0]) if base else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in base}))
        assert {x for x in r["base_labels"].split(",") if x} <= {x for x in r["labels"].split(",") if x} and 0 <= r["score"] <= 1


def test_changed_notices_are_covered_and_others_are_not(spark):
    mit = next(t for t, label in NOTICES.items() if label == "mit")
    rows = [("verbatim", mit), ("word missing", mit.replace("free of charge", "free charge")), ("word more", mit.replace("copy of", "copy or more of")),
            ("gpl", "This work is licensed under the GNU General Public License, version 3."), ("start", "permission is hereby granted free"),
            ("scattered", " x ".join(mit.split())), ("clean", "the license of the place")]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()} == {
        "verbatim": "mit", "word missing": "mit", "word more": "mit", "gpl": "gpl", "start": "", "scattered": "", "clean": ""}


def test_gnu_headers_name_their_license(spark):
    header = ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n"
              " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    versioned = "it under the terms of version {} as published by the Free Software Foundation."
    gpl, lgpl, agpl = (f"{kind}General Public License" for kind in ("", "Lesser ", "Affero "))
    rows = [("gpl", header.format(gpl)), ("lgpl", header.format(lgpl)), ("agpl", header.format(agpl)), ("lgpl", header.format("Library " + gpl)),
            ("gpl", header.format(gpl + " version 2")), ("lgpl", header.format(lgpl + " version 2.1")),
            ("gpl", versioned.format("2 of the GNU " + gpl)), ("lgpl", versioned.format("2.1 of the GNU " + lgpl)),
            ("lgpl", "Licensed under the GNU Lesser General Public License, version 3."), ("gpl,lgpl", header.format(gpl) + "\n" + header.format(lgpl)),
            ("", "You may copy it under the terms of the GNU Free Documentation License, published by the Free Software Foundation."),
            ("", "The GNU General Public License was written in 1989.")]
    df = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()}
    assert [found[n] for n in range(len(rows))] == [labels for labels, _ in rows]


def test_notices_equal_a_search_word_by_word(spark):
    """Each text is one changed template: the share of its words that stand in unchanged runs of three decides."""
    rng = random.Random(9)
    split = lambda t: re.findall("[a-z0-9]+", t.lower())
    rows, wanted = [], {}
    for n in range(150):
        template, label = rng.choice(list(TERMS.items()))
        words = split(template)
        kept = [rng.random() > rng.choice([0.0, 0.03, 0.15]) for _ in words]
        text = [w if keep else "zzz" for w, keep in zip(words, kept, strict=True)]
        inside = {p + k for p in range(len(words) - 2) if all(kept[p:p + 3]) for k in range(3)}
        rows.append((n, " ".join(text)))
        share = len(inside) / len(words)
        wanted[n] = (label, share) if share >= 0.8 else ("", 0.0)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(df, notices=TERMS).collect()}
    assert {n: (label, round(score, 9)) for n, (label, score) in found.items()} == {n: (label, round(score, 9)) for n, (label, score) in wanted.items()}


def test_one_label_for_each_license_and_none_for_clean_texts(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    rows = [("apache-2", apache), ("mit", "// SPDX-License-Identifier: MIT"), ("apache-2", "# SPDX-License-Identifier: Apache-2.0"),
            ("gpl", "SPDX-License-Identifier: GPL-3.0-only"), ("cc-by", "SPDX-License-Identifier: CC-BY-4.0"), ("cc-by-sa", "SPDX-License-Identifier: CC-BY-SA-4.0"),
            ("cc-by-nc", "SPDX-License-Identifier: CC-BY-NC-4.0"), ("", "SPDX-License-Identifier: Other"), ("", "the use of the software is a matter of the above copyright notice"),
            ("", "word " * 200_000), ("mit", "word " * 200_000 + next(iter(TERMS)))]
    df = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(df).collect()}
    assert [found[n][0] for n in range(len(rows))] == [label for label, _ in rows]
    assert all((score > 0) == (labels != "") for labels, score in found.values())


def test_empty_table_and_short_templates(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(df).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(df, {"gpl": "gpl"})
