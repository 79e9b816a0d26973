"""Licence notices in texts, found by comparing passages to templates.

Every run of consecutive lines, and every stretch of a template's length that
shares a word pair with it at the same place, is normalised to lower-case words
and compared to each template by the Dice coefficient of their word pairs.  A coefficient of
``least`` needs sets of similar size that share most pairs, so texts without most
of any template's pairs are ruled out first, and then most templates by counting
alone.  It is all expressions over a text, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SPDX id and wording of common notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def _pairs_of(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _words(passage: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often and deep it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pairs(passage: Column) -> Column:
    """All pairs of neighbouring words, in order; the first is of words 0 and 1."""
    return _with(_words(passage), lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def _line_runs(text: Column, hits: Column, longest: float) -> Column:
    """(start, end) in words of lines, and of consecutive lines with up to ``longest`` word pairs.

    ``hits`` are the places of pairs that templates have.  Runs that start or end
    with a line without any are left out: without that line they score higher.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")
    sizes = F.filter(F.transform(F.split(text, "\n"), lambda line: F.size(_words(line))), lambda n: n > 0)
    lines = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("lines")), lambda done, n: F.struct((done["at"] + n).alias("at"), F.array_append(
        done["lines"], F.struct(done["at"].alias("start"), (done["at"] + n).alias("end"))).alias("lines")), lambda done: done["lines"])
    touched = F.filter(lines, lambda line: F.exists(hits, lambda at: (at + 1 >= line["start"]) & (at < line["end"])))
    return _with(touched, lambda found: F.flatten(F.transform(found, lambda first, i: F.transform(
        F.filter(F.slice(found, i + 1, F.lit(int(longest) + 1)), lambda last: (last["start"] == first["start"]) | (last["end"] - first["start"] - 1 <= longest)),
        lambda last: F.struct(first["start"].alias("start"), last["end"].alias("end"))))))

def _stretches(pairs: Column, hits: Column, template: list[str]) -> Column:
    """(start, end) in words of stretches as long as the template that have one of its pairs where it has it."""
    starts = F.transform(hits, lambda at: F.struct(at.alias("at"), F.array_position(F.lit(template), F.element_at(pairs, at + 1)).cast("int").alias("place")))
    return F.array_distinct(F.transform(F.filter(starts, lambda s: s["place"] > 0), lambda s: F.struct(
        F.greatest(s["at"] + 1 - s["place"], F.lit(0)).alias("start"),
        F.least(s["at"] + 2 - s["place"] + len(template), F.size(pairs) + 1).alias("end"))))


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each row's id and ``notices``: an array of (score, license), one for each passage that matches, in order.

    A passage, which is a line, several consecutive ones or a stretch of words,
    takes the template with the highest coefficient, if that is at least ``least``.
    Of passages that overlap only the best counts, whole lines first.  Null and empty texts have no notice; repeated
    rows and null ids stay; other columns are ignored.
    """
    ordered = [(name, pairs) for name, pairs in ((name, _pairs_of(text)) for name, text in templates) if pairs]
    sets = [(name, sorted(set(pairs))) for name, pairs in ordered]
    bound = least / (2 - least)  # of the smaller set's size to the larger's, and of the shared pairs to either
    shortest, longest = min(len(p) for _, p in sets) * bound, max(len(p) for _, p in sets) / bound
    kept_type = "array<struct<rank:int,loss:double,size:int,start:int,end:int,license:string>>"

    def best(found: Column) -> Column:
        scores = [F.when(F.size(found).between(len(pairs) * bound, len(pairs) / bound), F.struct(
            (2 * F.size(F.array_intersect(found, F.lit(pairs))) / (F.size(found) + len(pairs))).alias("score"), F.lit(name).alias("license")))
            for name, pairs in sets]
        return F.array_max(F.array(*scores))

    def matches(rank: int, pairs: Column, passages: Column) -> Column:
        compared = F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.array_distinct(
            F.slice(pairs, p["start"] + 1, F.greatest(p["end"] - p["start"] - 1, F.lit(0)))).alias("pairs")))
        scored = F.transform(F.filter(compared, lambda p: F.size(p["pairs"]).between(shortest, longest)), lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), best(p["pairs"]).alias("best")))
        return F.transform(F.filter(scored, lambda p: p["best"]["score"] >= least), lambda p: F.struct(
            F.lit(rank).alias("rank"), (-p["best"]["score"]).alias("loss"), (p["end"] - p["start"]).alias("size"), p["start"].alias("start"),
            p["end"].alias("end"), p["best"]["license"].alias("license")))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    known_pairs = F.lit(sorted({pair for _, pairs in sets for pair in pairs}))

    def holds_most(known: Column, pairs: list[str]) -> Column:
        return F.size(F.array_intersect(known, F.lit(pairs))) >= len(pairs) * bound

    def notices(pairs: Column, known: Column, hits: Column) -> Column:
        stretches = F.flatten(F.array(*[F.when(holds_most(known, own), _stretches(pairs, hits, template)).otherwise(
            F.array().cast("array<struct<start:int,end:int>>")) for (_, template), (_, own) in zip(ordered, sets, strict=True)]))
        found = F.concat(matches(0, pairs, _line_runs(text, hits, longest)), matches(1, pairs, F.array_distinct(stretches)))
        kept = F.aggregate(F.array_sort(found), F.array().cast(kept_type), lambda kept, new: F.when(F.exists(
            kept, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])), kept).otherwise(F.array_append(kept, new)))
        in_order = F.array_sort(F.transform(kept, lambda m: F.struct(m["start"].alias("start"), (-m["loss"]).alias("score"), m["license"].alias("license"))))
        return F.transform(in_order, lambda m: F.struct(m["score"].alias("score"), m["license"].alias("license")))

    def searched(pairs: Column, known: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, at: F.when(F.array_contains(known, pair), at)), lambda at: at.isNotNull())
        return F.when(reduce(or_, [holds_most(known, own) for _, own in sets]), _with(hits, lambda hits: notices(pairs, known, hits))).otherwise(
            F.array().cast("array<struct<score:double,license:string>>"))

    return docs.select(F.col(id_col), _with(_pairs(text), lambda pairs: _with(
        F.array_intersect(pairs, known_pairs), lambda known: searched(pairs, known))).alias("notices"))
