"""Find licence notices in documents by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICE = 0.8

#: Notices by SPDX identifier; a licence may have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("LicenseRef-AllRightsReserved", "All rights reserved."),
    ("MIT-0", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
]


def _bsd() -> Iterator[tuple[str, str]]:
    """Both licences begin alike; what follows the second condition tells them apart."""
    for one, two, three in (("1.", "2.", "3."), ("", "", "")):
        text = (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
            f"{one} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            f"{two} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution. "
        )
        yield "BSD-2-Clause", f"{text} THIS SOFTWARE IS PROVIDED BY"
        yield "BSD-3-Clause", f"{text} {three} Neither the name of"


def _gnu() -> Iterator[tuple[str, str]]:
    kinds = [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Library ", "2.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")]
    for short, kind, version in kinds:
        name, number = f"GNU {kind}General Public License", version.removesuffix(".0")
        for what in ("program", "library"):
            terms = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name}"
            yield f"{short}-{version}-or-later", f"{terms} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version."
            yield f"{short}-{version}-only", f"{terms} as published by the Free Software Foundation, version {number} of the License."
            yield f"{short}-{version}-only", f"{terms} version {number} as published by the Free Software Foundation."
        yield f"{short}-{version}-only", f"This work is licensed under the {name}, version {number}."
        yield f"{short}-{version}-or-later", f"This work is licensed under the {name}, version {number} or later."
        yield f"{short}-{version}-or-later", f"This work is licensed under the {name}, version {number} or any later version."


def _creative_commons() -> Iterator[tuple[str, str]]:
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for version, where in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        for parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
            full = "-".join(names[x] for x in parts.split("-"))
            yield f"CC-{parts}-{version}", f"Licensed under CC {parts} {version}."
            yield f"CC-{parts}-{version}", f"This work is licensed under a Creative Commons {full} {version} {where} License."


NOTICES = list(dict.fromkeys([*NOTICES, *_bsd(), *_gnu(), *_creative_commons()]))

_WORD = re.compile(r"\w+")
_FOUND = "id long, licence string, dice double, start long, end long"


class Templates:
    """Word bigrams of normalised notices, and which notices hold each bigram."""

    def __init__(self, notices: list[tuple[str, str]], dice: float):
        self.dice = dice
        self.names, self.bags, self.sizes = [], [], []
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for name, text in notices:
            words = _WORD.findall(text.lower())
            bag = Counter(zip(words, words[1:]))
            if not bag:
                raise ValueError(f"a notice of {name} has fewer than two words")
            for pair in bag:
                self.holders[pair].append(len(self.names))
            self.names.append(name)
            self.bags.append(bag)
            self.sizes.append(bag.total())
        # a span with the given coefficient has this many bigrams of the notice, and at most that many in all
        self.least = [dice / (2 - dice) * n - 1e-9 for n in self.sizes]
        self.most = [int((2 - dice) / dice * n + 1e-9) for n in self.sizes]

    def find(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        words = _WORD.findall(text.lower())
        at: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(zip(words, words[1:])):
            if pair in self.holders:
                for k in self.holders[pair]:
                    at[k].append(i)
        spans = []
        for k, hits in at.items():
            if len(hits) >= self.least[k]:
                spans += self._spans(k, hits, words)
        taken: list[tuple[int, int]] = []
        for dice, size, start, end, k in sorted(spans, key=lambda s: (-s[0], -s[1], s[2], s[4])):
            if all(end < a or start > b for a, b in taken):
                taken.append((start, end))
                yield self.names[k], dice, start, end

    def _spans(self, k: int, hits: list[int], words: list[str]) -> Iterator[tuple[float, int, int, int, int]]:
        """For each first bigram, the best span that begins there: (dice, size, first word, last word, notice)."""
        bag, size, most = self.bags[k], self.sizes[k], self.most[k]
        for i, first in enumerate(hits):
            if i + self.least[k] > len(hits) or hits[min(i + max(int(self.least[k]), 1), len(hits)) - 1] - first >= most:
                continue
            left, both, best = dict(bag), 0, (0.0, 0)
            for last in hits[i:]:
                length = last - first + 1
                if length > most:
                    break
                pair = (words[last], words[last + 1])
                if left[pair]:
                    left[pair] -= 1
                    both += 1
                    best = max(best, (2 * both / (size + length), -last))
            if best[0] >= self.dice:
                yield best[0], size, first, -best[1] + 1, k


def _scan(notices: list[tuple[str, str]], dice: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, dice)
        for batch in batches:
            found = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found += [(key, *hit) for hit in templates.find(text.as_py() or "")]
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "licence", "dice", "start", "end"])

    return run


def licence_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    dice: float = DICE,
) -> DataFrame:
    """(id, licence, dice, start, end) for every licence notice in a text.

    Texts are lower-cased and cut into words of letters, digits and underscores. A notice is
    found where a span of the text has a Dice coefficient of at least ``dice`` with it, over
    bigrams with their counts; spans too short or too long for that are not compared.
    ``start`` and ``end`` are the first and last word of the span, from 0. Overlapping finds
    keep the best, then the longest notice, then the first. Null and empty texts hold none;
    repeated rows are reported each time.

    Documents are read where they lie and not shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan(notices, dice), _FOUND).withColumnRenamed("id", id_col)


def documents_with_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
