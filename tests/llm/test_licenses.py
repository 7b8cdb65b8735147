from __future__ import annotations

import random
import re

from placelens.llm import licenses


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain_search(docs):
    """Notices in documents that hold one notice each; of several licenses the best matching one."""
    found = set()
    for doc_id, text in docs:
        here = shingles(tokens(text))
        passed = []
        for name, notice in licenses.NOTICES:
            wanted = set(shingles(tokens(notice)))
            near = max((len(wanted.intersection(here[i : i + len(tokens(notice))])) for i in range(len(here))), default=0)
            if near >= 0.8 * len(wanted):
                passed.append(((near, near / len(wanted)), name, notice))
        kept = []
        for rank, name, notice in sorted(passed, reverse=True):
            if not any(r > rank and n != name for r, n, _ in kept):
                kept.append((rank, name, notice))
        found.update((doc_id, name, notice) for _, name, notice in kept)
    return found


def test_finds_what_a_plain_search_finds(spark):
    rng = random.Random(2)
    docs = []
    for doc_id in range(200):
        words = rng.choices(["the", "license", "under", "of", "in", "licensed", "cafe", "4", "0"], k=rng.choice([0, 4, 80]))
        if doc_id % 2:
            notice = rng.choice(licenses.NOTICES)[1].upper().split()
            if doc_id % 5 == 0:
                notice[len(notice) // 2] = "edited"
            at = rng.randint(0, len(words))
            words[at:at] = notice
        docs.append((doc_id, "\n".join(words)))
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["notice"]) for r in found} == plain_search(docs)
    texts = dict(docs)
    for r in found:
        if r["containment"] == 1:
            assert tokens(texts[r["doc_id"]])[r["first_word"] : r["last_word"] + 1] == tokens(r["notice"])


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, None, "x"), (2, "", "x"), (3, notice, "x"), (3, notice, "x"), (None, "so " * 5000 + notice, "x"), (4, "MIT License", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r["doc_id"] or 0, r["first_word"], r["last_word"]) for r in found) == [(0, 5000, 5004), (3, 0, 4), (3, 0, 4)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_tells_licenses_and_versions_apart(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    later = "of the License, or (at your option) any later version."
    gpl2 = f"This program {free} General Public License as published by the Free Software Foundation; either version 2 {later}"
    mit = next(notice for name, notice in licenses.NOTICES if name == "MIT" and len(notice) > 50)
    bsd = next(notice for name, notice in licenses.NOTICES if name == "BSD-2-Clause").replace("1.", "*").replace("2.", "*")
    texts = {
        gpl2: {"GPL-2.0"},
        gpl2.replace("version 2", "version 3"): {"GPL-3.0"},
        gpl2.replace("General", "Affero General").replace("version 2", "version 3"): {"AGPL-3.0"},
        f"This library {free} Lesser General Public License as published by the Free Software Foundation; either version 2.1 {later}": {"LGPL-2.1"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Licensed under CC BY-NC-SA 4.0.": {"CC-BY-NC-SA-4.0"},
        bsd: {"BSD-2-Clause"},
        f"{gpl2} {mit} {gpl2.replace('version 2', 'version 3')}": {"GPL-2.0", "MIT", "GPL-3.0"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()]
    assert [{name for n, name in found if n == doc_id} for doc_id in range(len(texts))] == list(texts.values())


def test_every_place_of_a_notice(spark):
    mit = next(notice for name, notice in licenses.NOTICES if name == "MIT" and len(notice) > 50)
    n = len(tokens(mit))
    rows = [(None, f"{mit} {mit} some code {mit}"), (None, f"a {mit}"), (2, " ".join(["code", mit] * 60))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["first_word"] for r in found if r["doc_id"] is None) == [0, 1, n, 2 * n + 2]
    assert sorted(r["first_word"] for r in found if r["doc_id"]) == [1 + i * (n + 1) for i in range(60)]
    assert {(r["license"], r["containment"], r["last_word"] - r["first_word"] + 1) for r in found} == {("MIT", 1.0, n)}


def test_license_tags(spark):
    text = "// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode here\n# spdx-license-identifier: GPL-2.0-only\nSPDX-License-Identifier: "
    found = licenses.find_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r["first_word"], r["last_word"], r["license"]) for r in found) == [(0, 7, "Apache-2.0 OR MIT"), (10, 16, "GPL-2.0-only")]


def test_own_templates(spark):
    own = spark.createDataFrame([("Own", "you may copy this work freely")], "license string, notice string")
    docs = spark.createDataFrame([(1, "now you may copy this work freely today"), (2, "Released under the MIT License.")], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs, own).collect()] == [(1, "Own")]


def test_runs_without_python_in_tasks(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = licenses.find_licenses(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
