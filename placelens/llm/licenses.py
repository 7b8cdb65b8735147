"""License notices in documents, found with built-in Spark functions only.

Documents are read as windows of six words that start at every second word, so
neighbouring windows overlap and each five-word shingle lies in exactly one window. A
window's MinHash (the smaller hash of its two shingles) under each of ``BANDS`` functions
is one band. A template of a single shingle shares half of its window's shingles, so one
of the bands finds it with a probability of 1 - 0.5 ** BANDS = 0.9998; longer templates
have windows whose shingles agree fully, which every band finds. Candidates are verified
by the exact share of the template's shingles that stand where the window puts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 12
MIN_CONTAINMENT = 0.8
TAG = "(?i)SPDX-License-Identifier:"
#: Templates that a broadcast may hold; more are joined by a shuffle.
BROADCAST_TEMPLATES = 10_000

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_FREE = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
_PUBLISHED = "as published by the Free Software Foundation; either version"
_LATER = "of the License, or (at your option) any later version."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)

#: Notices by SPDX license name: the short statement and the opening of the standard notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", f"This program {_FREE} General Public License {_PUBLISHED} 2 {_LATER}"),
    ("GPL-2.0", f"This program {_FREE} General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.0", f"This library {_FREE} Library General Public License {_PUBLISHED} 2 {_LATER}"),
    ("LGPL-2.1", f"This library {_FREE} Lesser General Public License {_PUBLISHED} 2.1 {_LATER}"),
    ("LGPL-3.0", f"This library {_FREE} Lesser General Public License {_PUBLISHED} 3 {_LATER}"),
    ("AGPL-3.0", f"This program {_FREE} Affero General Public License {_PUBLISHED} 3 {_LATER}"),
    ("BSD-2-Clause", f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((f"CC-{code}-{v}", f"Licensed under CC {code} {v}.") for code in _CREATIVE_COMMONS for v in ("2.0", "2.5", "3.0", "4.0")),
    *(
        (f"CC-{code}-{v[:3]}", f"This work is licensed under a Creative Commons {name} {v} License.")
        for code, name in _CREATIVE_COMMONS.items()
        for v in ("3.0 Unported", "4.0 International")
    ),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices: license, notice."""
    rows = F.array(*(F.struct(F.lit(a).alias("license"), F.lit(b).alias("notice")) for a, b in NOTICES))
    return spark.range(1).select(F.inline(rows))


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words_: Column) -> Column:
    """The five-word shingles as an array of strings; the words are bound once for all of them."""
    each = F.transform(
        F.array(words_),
        lambda w: F.transform(
            F.sequence(F.lit(1), F.size(w) - SHINGLE + 1), lambda i: F.concat_ws(" ", F.slice(w, i, SHINGLE))
        ),
    )
    return F.when(F.size(words_) >= SHINGLE, F.get(each, F.lit(0))).otherwise(F.array().cast("array<string>"))


def _shingle_hash(shift: int) -> Column:
    """Hash of the shingle ``shift`` words from column ``at``; null beyond the words."""
    at = F.col("at") + shift
    return F.when((at >= 0) & (at + SHINGLE <= F.size("words")), F.xxhash64(*(F.get("words", at + i) for i in range(SHINGLE))))


def _band_keys(df: DataFrame, step: int) -> DataFrame:
    """The rows of ``df`` (with words) once for each window and band: columns at, one, two, band and key."""
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE, F.lit(step)))
    windows = df.select("*", F.explode_outer(starts).alias("at")).where("at is not null")
    hashed = windows.select("*", _shingle_hash(0).alias("one"), _shingle_hash(1).alias("two"))
    keys = [F.least(F.xxhash64("one", F.lit(k)), F.when(F.col("two").isNotNull(), F.xxhash64("two", F.lit(k)))) for k in range(BANDS)]
    return hashed.select(*df.columns, "at", "one", "two", F.posexplode(F.array(*keys)).alias("band", "key"))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every license notice in the documents: doc_id, license, notice, containment, first_word, last_word.

    ``templates`` (license, notice) defaults to the built-in ones; a notice needs five words.
    A notice is found wherever a stretch of its own length holds ``min_containment`` of its
    distinct five-word shingles; of stretches that overlap by more than half, the best, then
    first one is returned. Where notices of several licenses match one place, as those of two
    versions do, the license with the most matching shingles there is returned. Lines with
    an SPDX license identifier are returned too. Null, empty and shorter texts have no
    notice. Repeated rows are each reported; extra columns are ignored.
    """
    notices = (templates if templates is not None else license_templates(docs.sparkSession)).select("license", "notice").distinct()
    known = _band_keys(notices.select("license", "notice", words(F.col("notice")).alias("words")), 1).select(
        "key",
        "license",
        "notice",
        F.size("words").alias("length"),
        F.array_distinct(_shingles(F.col("words"))).alias("wanted"),
        F.col("at").alias("offset"),
        F.col("one").alias("known_one"),
        F.col("two").alias("known_two"),
        _shingle_hash(-1).alias("known_before"),
        _shingle_hash(2).alias("known_after"),
    )
    if notices.count() <= BROADCAST_TEMPLATES:
        known = F.broadcast(known)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("words"))
    # Which shingles agree tells where the notice would start. Windows with the same shingles
    # agree in every band, and overlap neighbours in some; the first band stands for all.
    first, second = F.col("one") == F.col("known_one"), F.col("two").eqNullSafe(F.col("known_two"))
    shift = F.when(first | second, 0).when(F.col("two") == F.col("known_one"), 1).otherwise(-1)
    neighbour = F.when(shift == 1, F.col("one").eqNullSafe(F.col("known_before"))).when(shift == -1, F.col("two").eqNullSafe(F.col("known_after")))
    once = F.when(shift == 0, (F.col("band") == 0) | ~first | ~second).otherwise(~neighbour)
    start = F.greatest(F.col("at") - F.col("offset") + shift, F.lit(0))
    near = _band_keys(texts, 2).join(known, "key").where(once).select(
        "row", "doc_id", "license", "notice", "wanted", start.alias("start"), F.slice("words", start + 1, F.col("length")).alias("near")
    )
    here = near.select("row", "doc_id", "license", "notice", "wanted", "start", _shingles(F.col("near")).alias("here"))
    matched = F.size(F.array_intersect("wanted", "here"))
    places = F.transform("here", lambda s, i: F.when(F.array_contains("wanted", s), i))
    found = here.select("row", "doc_id", "license", "notice", "start", matched.alias("matched"), (matched / F.size("wanted")).alias("containment"), places.alias("places"))
    place = F.struct("matched", "containment", F.array_min("places").alias("first"), F.array_max("places").alias("last"))
    best = found.groupBy("row", "doc_id", "license", "notice", "start").agg(F.max(place).alias("place"))
    # Filtered after the aggregate: pushed into the join, this test would take it out of
    # generated code, and every window would carry a copy of the whole text.
    passed = best.where(F.col("place.containment") >= min_containment).select(
        "row",
        "doc_id",
        "place.matched",
        "place.containment",
        (-F.col("start")).alias("early"),
        "license",
        "notice",
        (F.col("start") + F.col("place.first")).alias("first_word"),
        (F.col("start") + F.col("place.last") + SHINGLE - 1).alias("last_word"),
    )
    together = passed.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct(*passed.columns[2:])), asc=False).alias("ranked"))
    # From the best match down, so that only notices that stay themselves displace others.
    kept = F.aggregate(
        "ranked",
        F.slice("ranked", 1, 0),
        lambda kept, one: F.when(F.exists(kept, lambda other: _outdone(one, other)), kept).otherwise(F.array_append(kept, one)),
    )
    columns = ["doc_id", "license", "notice", "containment", "first_word", "last_word"]
    in_words = together.select("doc_id", F.inline(kept)).select(*columns)
    return in_words if templates is not None else in_words.unionByName(license_tags(docs).select(*columns))


def license_tags(docs: DataFrame) -> DataFrame:
    """Lines such as ``SPDX-License-Identifier: MIT``, in the columns of ``find_licenses``."""
    pieces = docs.where(F.col("text").rlike(TAG)).select(F.col("doc_id").cast("long").alias("doc_id"), F.split("text", TAG).alias("pieces"))
    each = pieces.select("doc_id", "pieces", F.explode(F.sequence(F.lit(1), F.size("pieces") - 1)).alias("n"))
    license_ = F.regexp_extract(F.get("pieces", F.col("n")), r"^[ \t(]*([A-Za-z0-9.+-]+(?: (?:AND|OR|WITH) [A-Za-z0-9.+-]+)*)", 1)
    before = F.size(words(F.array_join(F.slice("pieces", 1, F.col("n")), " "))) + 3 * (F.col("n") - 1)
    found = each.select("doc_id", license_.alias("license"), before.alias("first_word")).where("license != ''")
    return found.select(
        "doc_id",
        "license",
        F.concat(F.lit("SPDX-License-Identifier: "), "license").alias("notice"),
        F.lit(1.0).alias("containment"),
        "first_word",
        (F.col("first_word") + 2 + F.size(words(F.col("license")))).alias("last_word"),
    )


def _outdone(one: Column, other: Column) -> Column:
    """Whether ``one`` is a worse match of the same notice in the same place, or another license's notice matches more of it."""
    shared = F.least(one["last_word"], other["last_word"]) - F.greatest(one["first_word"], other["first_word"]) + 1
    same_place = 2 * shared > F.least(*(x["last_word"] - x["first_word"] + 1 for x in (one, other)))
    better = F.struct(other["matched"], other["containment"]) > F.struct(one["matched"], one["containment"])
    return same_place & ((one["notice"] == other["notice"]) & (one["license"] == other["license"]) | (one["license"] != other["license"]) & better)
