"""Licence texts and notices in documents, by the digest of their canonical form.

Whole texts and single lines are normalised (case, punctuation, copyright lines, equivalent
spellings) and hash-joined to the digests of known licences, so a match is a match of the entire
text or line.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.sources.tables import read_table

#: Licences by their short identifier, with the names that notices call them by.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}
#: Sentences that put a text under a licence.
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
           "This work is licensed under {}", "This work is licensed under the {}", "This file is licensed under the {}", "This project is licensed under the {}"]

#: Full texts of short licences, without their copyright lines; the others are in `licence_texts`.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}


#: What follows "copyright" where a licence speaks of it, and not in a copyright line.
_SPOKEN_OF = r"(?!\W+(?:notices?|licen[cs]es?|holders?|owners?|laws?|treaty|doctrines?|interest|ownership|patent|line|permission|disclaimer|statement|status|also|if|and|or|on|in|the|to|of|is|as|for|applicable|resulting|related)\b)"


def canonical_lines(text: Column) -> Column:
    """Lower case, without copyright lines, titles and punctuation, in one spelling; line breaks stay."""
    text = F.regexp_replace(F.lower(text), rf"(?m)^\W*(copyright\b{_SPOKEN_OF}|\(c\)\s*\d|©|all rights reserved\b|the mit license\b|mit license\b|isc license\b)[^\n]*$", "\n")
    text = F.regexp_replace(text, r"\blicen[cs]e", "license")
    text = F.regexp_replace(text, r"\bversion\b|\bv(?=\d)", "")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def canonical(lines: Column) -> Column:
    """`canonical_lines` as one line."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def full_texts() -> dict[str, str]:
    """The full texts that the scan knows, by licence."""
    return TEXTS | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}


def _editions(licence: str, text: str) -> set[str]:
    """A licence as it is found: with and without its appendix, and short ones with a title or bullets."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    found = {text, terms, terms + end, text.partition("For more information, please refer to")[0]}
    if len(text) < 5000:
        found |= {re.sub(r"(?m)^\d\. ", "* ", x) for x in found}
        found |= {f"{the}{name}\n{x}" for x in found for name in NAMES[licence] for the in ("", "The ")}
    return found | {x.replace("http://", "https://") for x in found} | {x.replace("https://", "http://") for x in found}


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, known_text`` of the notices and texts that the scan knows."""
    notices = {notice.format(name): licence for licence, names in NAMES.items() for name in names for notice in NOTICES}
    notices |= {f"SPDX-License-Identifier: {licence}": licence for licence in NAMES}
    rows = [(licence, text) for text, licence in notices.items()] + [(licence, x) for licence, text in full_texts().items() for x in _editions(licence, text)]
    return spark.createDataFrame(rows, "licence string, known_text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, whole_text, notices`` for each row of ``docs(doc_id, text)``.

    ``whole_text`` are the licences of ``known(licence, known_text)`` whose canonical digest is
    that of the whole text, ``notices`` those of single lines; both are sorted and distinct, and
    empty where nothing matches, as for null, empty and blank texts. Repeated rows each keep a
    row; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    digest = F.sha2(F.col("unit"), 256).alias("digest")
    known = known.select("licence", canonical(canonical_lines(F.col("known_text"))).alias("unit")).where("unit <> ''")
    # Texts and lines go on if they begin like a known one, so every match does.
    begins = lambda unit: F.substring(unit, 1, 16)
    starts = [r[0] for r in known.select(begins(F.col("unit"))).distinct().collect()]
    known = known.select("licence", digest).distinct()
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_code")]
    lines = texts.select(*key, canonical_lines(F.col("text")).alias("lines"))
    unit = lambda whole: lambda x: F.struct(x.alias("unit"), F.lit(whole).alias("whole"))
    units = F.concat(F.array(unit(True)(canonical(F.col("lines")))), F.transform(F.transform(F.split("lines", "\n"), lambda x: F.trim(x)), unit(False)))
    units = lines.where("lines is not null").select("doc_id", "text_code", F.inline(F.filter(units, lambda x: begins(x["unit"]).isin(starts))))
    found = units.select("doc_id", "text_code", "whole", digest).join(known, "digest")
    names = lambda whole: F.array_sort(F.collect_set(F.when(F.col("whole") == whole, F.col("licence"))))
    found = found.groupBy("doc_id", "text_code").agg(names(True).alias("whole_text"), names(False).alias("notices"))
    rows = texts.select(*key)
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_code"] == found["text_code"])
    none = F.array().cast("array<string>")
    return rows.join(found, same, "left").select(rows["doc_id"], F.coalesce("whole_text", none).alias("whole_text"), F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is, or says it is under."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
