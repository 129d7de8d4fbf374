"""License notices in texts: windows that collide with a template in MinHash bands, then exact containment.

A template is the set of its five-word shingles.  Overlapping windows of a text
are signed with the same hash functions as the templates; equal bands make a
candidate.  A candidate counts when the text around the window really holds at
least 80 % of the template's shingles.

Windows of ``2 * size`` shingles begin every ``size`` shingles, so one of them holds
any notice of up to ``size`` shingles.  Sizes are powers of two.  A template belongs to
the least one that it fits and fills a quarter of the window at least, a fifth where
80 % is there.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.quality import with_value
from regioncast.llm.shared import stored

#: Notices by the identifier of their license.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
]
#: Notices of these differ in a single word, so these five have to stand there unchanged.
TELLING = {
    "GPL-3.0": "the GNU General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
    "AGPL-3.0": "GNU Affero General Public License",
}
#: The first license is the second without one of its clauses, so it is reported only where the second isn't found.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
SHINGLE = 5
#: One minimum a band: a fifth in common then collides with probability 1 - 0.8 ** 32 = 99.9 %.
BANDS = 32
CONTAINED = 0.8
#: Words of a text: runs of letters, digits, dots and hyphens within; case and other marks don't matter.
#: The last quantifier is possessive: a greedy one would use up the stack on a very long word.
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*+"


def shingles_of(text: Column) -> Column:
    """The hashes of all runs of five words of a text, in order."""
    words = F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)
    )
    return with_value(
        words,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, SHINGLE)]),
        ),
    )


def minima(shingles: Column) -> Column:
    """The least hash of a set of shingles under each hash function, as ``band, low``."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda k: F.struct(k.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k))).alias("low")),
    )


def signed_templates(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Every template with its shingles, those that must not miss, and its window size.

    Columns: ``template, license, wanted, telling, size``.
    """
    rows = spark.createDataFrame(
        [(i, name, notice, TELLING.get(name)) for i, (name, notice) in enumerate(templates)],
        "template int, license string, notice string, told string",
    )
    longest = max((len(notice) for _, notice in templates), default=1)  # no notice has more shingles than characters
    sizes = F.array(*[F.lit(1 << i) for i in range(longest.bit_length() + 1)])
    return rows.select(
        "template",
        "license",
        F.array_distinct(shingles_of(F.col("notice"))).alias("wanted"),
        shingles_of(F.col("told")).alias("telling"),
    ).withColumn("size", F.array_min(F.filter(sizes, lambda s: s >= F.size("wanted"))))


def licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licenses that each text carries a notice of: ``doc_id, licenses`` (sorted, without repeats).

    ``templates`` are pairs of a license and a notice of five words or more, up to a
    whole license text; shorter ones are never found.  Returns one row for each row of ``docs``.  Null, empty and very short texts carry none;
    repeated rows are searched one by one.  Other columns are ignored; an empty
    table gives no rows.
    """
    signed = signed_templates(docs.sparkSession, templates).filter(F.size("wanted") > 0)
    known = signed.select("wanted", "size").collect()  # as many rows as templates
    seeds = sorted({s for row in known for s in row["wanted"]})
    sizes = sorted({row["size"] for row in known})

    def windows(shingles: Column) -> Column:
        """The windows with some shingle of a template; others can't hold a notice."""

        def around(hits: Column, size: int) -> Column:
            numbers = F.transform(hits, lambda i: F.array(F.floor(i / size), F.greatest(F.floor(i / size) - 1, F.lit(0))))
            return F.transform(
                F.array_distinct(F.flatten(numbers)),
                lambda n: F.struct(
                    F.lit(size).alias("size"), F.slice(shingles, (n * size + 1).cast("int"), 2 * size).alias("held")
                ),
            )

        places = F.filter(F.transform(shingles, lambda s, i: F.when(s.isin(seeds), i)), lambda i: i.isNotNull())
        return with_value(places, lambda hits: F.concat(*[around(hits, size) for size in sizes]))

    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            with_value(shingles_of(F.col(text_col)), windows).alias("windows"),
        ),
        "license-windows",
    )
    signatures = signed.select("template", "license", "wanted", "telling", "size", F.inline(minima(F.col("wanted"))))
    held = found.select("row", F.inline("windows")).select("row", "size", "held", F.inline(minima(F.col("held"))))
    candidates = held.join(F.broadcast(signatures), ["size", "band", "low"])
    sure = candidates.filter(F.size(F.array_intersect("wanted", "held")) >= CONTAINED * F.size("wanted")).filter(
        F.size(F.array_except("telling", "held")) == 0
    )
    by_text = sure.groupBy("row").agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    for part, whole in PART_OF.items():
        both = F.array_contains("licenses", whole)
        by_text = by_text.withColumn("licenses", F.when(both, F.array_remove("licenses", part)).otherwise(F.col("licenses")))
    return found.select("row", "doc_id").join(by_text, "row", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")
    )
