"""Finding the licence of each file, from its own notice or its directory's."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.store import stored

#: Licence notices as they usually stand in files, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is free software under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License "
    "as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
)
_CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License."
#: First paragraphs of the headers that licences ask for in source files.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", _GNU.format("program", ";", "", ";", "2")),
    ("GPL-3.0", _GNU.format("program", ":", "", ",", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("program", ":", "Lesser ", ",", "3")),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero ", ",", "3")),
    ("CC-BY-4.0", _CREATIVE.format("Attribution")),
    ("CC-BY-SA-4.0", _CREATIVE.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CREATIVE.format("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _CREATIVE.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CREATIVE.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _CREATIVE.format("Attribution-NonCommercial-NoDerivatives")),
]
#: What follows the first paragraph in a whole header.
_GNU_REST = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details. You should have "
    "received a copy of the GNU {1}General Public License along with this {0}. If not, see <https://www.gnu.org/licenses/>."
)
_REST = {
    "Apache-2.0": " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                  '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                  "specific language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU_REST.format("program", ""), "GPL-3.0": _GNU_REST.format("program", ""), "LGPL-2.1": _GNU_REST.format("library", "Lesser "),
    "LGPL-3.0": _GNU_REST.format("program", "Lesser "), "AGPL-3.0": _GNU_REST.format("program", "Affero "),
}
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_TERM = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
#: Only lines and sentences with one of these words are taken for notices.
_ANCHORS = r"(?i)licen[cs]|unencumbered"
#: The same for headers and whole texts, some of which never name themselves a licence.
_GRANTS = r"(?i)licen[cs]|unencumbered|redistribution|permission"
_TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*(?: +(?:AND|OR|WITH) +\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*){0,50})"
#: A line without letters or digits, also inside a comment.
_BLANK = r"\n[^\p{L}\p{N}\n]*(?=\n)"
_CODE = r"(?m)^(?![^\S\n]*(?:#|//|/?\*|;|--|%|$)).*$"
_COMMENT = r"(?s)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}"


def license_texts() -> list[tuple[str, str]]:
    """Headers, whole and by their first paragraph, and complete licence texts, by SPDX identifier.

    The Affero licence is compared by the text of GPL 3 under its own name, from which it differs little otherwise.
    """
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files("adpulse.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    texts.append(("AGPL-3.0", re.sub(r"(?i)(GNU)(\s+General)", r"\1 Affero\2", dict(texts)["GPL-3.0"])))
    grant = next(p for p in dict(texts)["MIT"].split("\n\n") if p.startswith("Permission"))
    return [*HEADERS, *((name, text + _REST[name]) for name, text in HEADERS if name in _REST), ("MIT", grant), *sorted(texts)]


def terms(text: Column) -> Column:
    """Lower-case words of a notice; numbers keep their dots, names their hyphens."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, "(?i)licence", "license")), F.lit(_TERM), F.lit(0))


def term_pairs(text: Column) -> Column:
    """Each word with the one after it. Long texts share many words by chance, but few pairs."""
    words = terms(text)
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def sentences(text: Column) -> Column:
    """Lines, and sentences also across the ends of lines, that name a licence."""
    lines = F.split(text, r"\n|(?<=[.!?])\s+(?=\p{Lu})")
    unwrapped = F.split(text, _BLANK + r"|(?<=[.!?])\s[^\p{L}\p{N}\n]*(?=\p{Lu})")
    return F.filter(F.array_union(lines, unwrapped), lambda s: s.rlike(_ANCHORS))


def passages(text: Column) -> Column:
    """The whole text, its sections, comments and paragraphs, where they may grant a licence."""
    parts = F.concat(
        F.array(text), F.split(text, r"\n(?=#{1,6} )"), F.split(text, _CODE), F.regexp_extract_all(text, F.lit(_COMMENT), F.lit(0)), F.split(text, _BLANK)
    )
    return F.filter(F.array_distinct(parts), lambda s: s.rlike(_GRANTS))


def template_weights(spark: SparkSession, templates: list[tuple[str, str]], split: Callable[[Column], Column] = terms) -> DataFrame:
    """``term``, ``rarity`` and, per ``template`` with the term, its ``license`` and ``weight`` in a unit vector."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    counts = rows.select("template", "license", F.explode(split(F.col("notice"))).alias("term")).groupBy("template", "license", "term").agg(F.count("*").alias("n"))
    rarity = counts.groupBy("term").agg((F.log((len(templates) + 1) / (F.count("*") + F.lit(1))) + 1).alias("rarity"))
    weighed = counts.join(rarity, "term").withColumn("weight", F.col("n") * F.col("rarity"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, "template").select("term", "rarity", "template", "license", (F.col("weight") / F.col("norm")).alias("weight"))


def _alike(parts: DataFrame, templates: list[tuple[str, str]], split: Callable[[Column], Column], least: float) -> DataFrame:
    """``id``, ``license`` and ``likeness`` of each of ``parts`` (``id``, ``part``) that is like a template.

    Compares TF-IDF vectors by their cosine; terms that no template has count at the highest rarity.
    """
    weights = stored(template_weights(parts.sparkSession, templates, split), "notice-weights")
    rarest = weights.agg(F.max("rarity")).first()[0]
    counts = (
        parts.select("id", F.xxhash64("part").alias("part"), F.explode(split(F.col("part"))).alias("term"))
        .groupBy("id", "part", "term").agg(F.count("*").alias("n"))
    )
    rarity = weights.select("term", "rarity").distinct()
    weighed = counts.join(F.broadcast(rarity), "term", "left").withColumn("value", F.col("n") * F.coalesce("rarity", F.lit(rarest)))
    norms = weighed.groupBy("id", "part").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    dots = (
        weighed.join(F.broadcast(weights.drop("rarity")), "term")
        .groupBy("id", "part", "template", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    )
    likeness = F.round(F.col("dot") / F.col("norm"), 6)
    return dots.join(norms, ["id", "part"]).select("id", "license", likeness.alias("likeness")).where(F.col("likeness") >= least)


def license_scores(files: DataFrame, notices: dict[str, str] = NOTICES, least: float = 0.75) -> DataFrame:
    """Best licence of each text of ``files`` (``id``, ``text``) that holds a notice.

    Every line and sentence that names a licence is compared with the notices,
    and every paragraph, comment, section and whole text with the headers and
    complete texts of licences. An SPDX tag counts as it stands, with GNU
    licences named without "only" or "or later". Returns ``id``, ``license`` and
    ``likeness``, of texts whose best is ``least`` or more; ties go to the first
    licence by name.
    """
    named = files.where(F.col("text").rlike(_GRANTS))
    short = _alike(named.select("id", F.explode(sentences(F.col("text"))).alias("part")), list(notices.items()), terms, least)
    long = _alike(named.select("id", F.explode(passages(F.col("text"))).alias("part")), license_texts(), term_pairs, least)
    tag = F.regexp_replace(F.regexp_extract("text", _TAG, 1), r"(GPL-\d\.\d)(?:-only|-or-later|\+)", "$1")
    tagged = named.select("id", tag.alias("license"), F.lit(1.0).alias("likeness")).where("license <> ''")
    return short.unionByName(long).unionByName(tagged).groupBy("id").agg(
        F.min_by("license", F.struct(-F.col("likeness"), "license")).alias("license"), F.max("likeness").alias("likeness")
    )


def ancestors(path: Column) -> Column:
    """Directories above a path, the nearest first; the root is an empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame, notices: dict[str, str] = NOTICES, least: float = 0.75) -> DataFrame:
    """Licence of every row of ``files`` (``doc_id``, ``path``, ``text``).

    A file has the licence of its own notice, else that of the nearest directory
    above it with a licence file. If a directory has several licence files, the
    likeliest counts, then the first by name. Returns ``doc_id``, ``path``,
    ``license``, ``likeness`` and ``found_in``: ``file``, the directory, or null
    if there is no licence. A null path has no directory, a null text no
    notice. Rows that repeat a doc_id and path count as one file.
    """
    named = files.select("doc_id", "path", "text", F.xxhash64("doc_id", "path").alias("id"))
    own = stored(license_scores(named.select("id", "text"), notices, least), "file-licenses")
    rows = named.select("id", "doc_id", "path").distinct()
    scored = rows.join(own, "id", "left")
    directory = F.element_at(ancestors(F.col("path")), 1)
    shared = stored(
        scored.where(F.col("path").rlike(_LICENSE_FILE) & F.col("license").isNotNull()).groupBy(directory.alias("directory"))
        .agg(F.min_by(F.struct("license", "likeness"), F.struct(-F.col("likeness"), "license")).alias("shared")),
        "directory-licenses",
    )
    inherited = (
        scored.where("license IS NULL AND path IS NOT NULL")
        .select("id", F.explode(ancestors(F.col("path"))).alias("directory")).join(shared, "directory")
        .groupBy("id").agg(F.max_by(F.struct("directory", "shared"), F.length("directory")).alias("nearest"))
    )
    return scored.join(inherited, "id", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.shared.license").alias("license"),
        F.coalesce("likeness", "nearest.shared.likeness").alias("likeness"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("nearest.directory")).alias("found_in"),
    )
