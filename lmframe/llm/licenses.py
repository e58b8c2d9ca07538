"""Licences of files, from their notices or the nearest folder above.

Every sentence of a file is compared with the usual notices of common licences by the
cosine of their TF-IDF vectors.  Word weights come from the files themselves: a word
that few files hold counts for more.  A file without a notice of its own takes the
licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmframe.llm.common import stored

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright"],
}
#: Least cosine of a sentence and a notice.
ALIKE = 0.8
_TOKEN = re.compile("[a-z0-9]+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
#: Names of files whose licence holds for the folder.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)(\..*)?$"


def _tokens(text: str) -> Counter:
    return Counter(_TOKEN.findall(text.lower()))


class NoticeIndex:
    """TF-IDF vectors of the notices, with weights from the number of files that hold a word."""

    def __init__(self, counts: dict[str, int], files: int, notices: dict[str, list[str]] = NOTICES) -> None:
        self.weight = {t: math.log((1 + files) / (1 + counts.get(t, 0))) + 0.01 for t in notice_words(notices)}
        self.other = max(self.weight.values())
        self.vectors = [(name, self.vector(_tokens(text))) for name, texts in notices.items() for text in texts]
        signals = {t for _, vector in self.vectors for t in self._needed(vector)}
        self.signal = re.compile("|".join(sorted(signals)))

    @staticmethod
    def _needed(vector: dict[str, float]) -> Iterator[str]:
        """The heaviest words of a notice; a sentence with none of them can't be alike."""
        rest = 1.0
        for term, x in sorted(vector.items(), key=lambda item: -item[1]):
            if rest < ALIKE ** 2:
                return
            yield term
            rest -= x * x

    def vector(self, tokens: Counter) -> dict[str, float]:
        found = {t: n * self.weight.get(t, self.other) for t, n in tokens.items()}
        length = math.sqrt(sum(x * x for x in found.values())) or 1.0
        return {t: x / length for t, x in found.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence whose notice is most like a sentence of the text, and the cosine."""
        name, best = None, 0.0
        if not self.signal.search(text.lower()):
            return name, best
        for sentence in _SENTENCE_END.split(text):
            if self.signal.search(sentence.lower()):
                mine = self.vector(_tokens(sentence))
                for of, notice in self.vectors:
                    alike = sum(x * mine.get(t, 0.0) for t, x in notice.items())
                    if alike >= ALIKE and alike > best:
                        name, best = of, alike
        return name, best


def notice_words(notices: dict[str, list[str]] = NOTICES) -> set[str]:
    """All words of the notices."""
    return {t for texts in notices.values() for text in texts for t in _tokens(text)}


def notice_index(files: DataFrame, text_col: str = "text") -> NoticeIndex:
    """Count in how many of the files each word of the notices occurs."""
    words = F.array(*[F.lit(w) for w in sorted(notice_words())])
    found = F.array_intersect(F.split(F.lower(F.col(text_col)), "[^a-z0-9]+"), words)
    counts = files.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return NoticeIndex({r["word"]: r["count"] for r in counts}, files.count())


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Find each file's own licence and the one that holds for it.

    Returns a row per input row: all columns but the text, ``own_license`` and its
    ``similarity``, ``license`` and ``license_folder``, the folder that it was inherited
    from (null for an own licence or none).  Null texts have no notice and null paths no
    folder.  Where a folder has several licence files, the first by name counts.
    """
    index = notice_index(files, text_col)

    @F.pandas_udf("license string, similarity double")
    def detect(texts):
        import pandas as pd

        return pd.DataFrame([index.best(t or "") for t in texts], columns=["license", "similarity"])

    rest = [c for c in files.columns if c != text_col]
    folder = F.regexp_replace(F.col(path_col), "[^/]*$", "")
    found = stored(files.withColumn("_found", detect(F.col(text_col))).select(
        *rest, F.col("_found.license").alias("own_license"), F.col("_found.similarity").alias("similarity"),
        folder.alias("_folder")), "file-licences")
    name = F.regexp_extract(F.col(path_col), "[^/]*$", 0)
    folders = (found.where(name.rlike(LICENCE_FILE) & F.col("own_license").isNotNull())
               .groupBy(F.col("_folder").alias("license_folder")).agg(F.min_by("own_license", name).alias("inherited")))
    depth = F.size(F.split("_folder", "/"))
    above = F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(
        F.array_join(F.slice(F.split("_folder", "/"), 1, n - 1), "/"), F.when(n > 1, "/").otherwise("")))
    # One row for each folder and one above it: far fewer than files.
    nearest = (found.where("_folder is not null").select("_folder").distinct()
               .select("_folder", F.explode(above).alias("license_folder")).join(folders, "license_folder")
               .groupBy(F.col("_folder").alias("_in")).agg(F.max_by(
                   F.struct("license_folder", "inherited"), F.length("license_folder")).alias("_up")))
    up = F.when(F.col("own_license").isNull(), F.col("_up"))
    return found.join(nearest, F.col("_folder") == F.col("_in"), "left").select(
        *rest, "own_license", "similarity", F.coalesce("own_license", up["inherited"]).alias("license"),
        up["license_folder"].alias("license_folder"))
