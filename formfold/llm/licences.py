"""Find licence texts by the digest of their canonical form.

Licence texts are copied with other case, punctuation, line breaks, copyright lines and
spellings.  Taking those differences away leaves one canonical text per licence, whose
digest is looked up in a table of known licences with a hash join.  Whole documents are
looked up, and so is each line by itself, since notices often stand in a line of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.sources.tables import read_table

#: Full texts, by SPDX identifier: one file each in ``licence_texts``.
FULL_TEXTS = {path.stem: path.read_text(encoding="utf-8")
              for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
#: Names that notices give a licence, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
}
#: Sentences around the name that make up a notice.
NOTICES = ("{}", "Licensed under {}", "Released under {}", "Distributed under {}",
           "Available under {}", "This work is licensed under {}", "This file is licensed under {}",
           "This software is licensed under {}", "This project is licensed under {}",
           "SPDX-License-Identifier: {}")

#: Spellings that count as equal, as patterns on lower-case words between single spaces.
EQUIVALENT = (
    (r"\b(sub ?)?licen[cs](e[ds]?|ing)\b", "$1licens$2"),
    (r"\bcopyright owners?\b", "copyright holder"), (r"\bcopyright holders\b", "copyright holder"),
    (r"\bnon commercial\b", "noncommercial"), (r"\bnon infringement\b", "noninfringement"),
    (r"\bsub licens", "sublicens"), (r"\b(version|ver|v) (?=[0-9])", ""), (r"\bv(?=[0-9])", ""),
    (r"\bneither (the )?name of .{1,200}? nor (the )?names of\b", "neither name nor names of"),
    (r"\band or\b", "or"), (r"\bhttps\b", "http"), (r"\bthe\b ?", ""),
)
#: Lines that say who holds the rights, not sentences of a licence that break before these words.
_COPYRIGHT_LINE = (
    r"(?im)^[ \t/*#;-]*+(copyright\b(?=[ \t]*+[^\s,;.)/\"”-])(?![ \t]++(a|also|and|are|as|can|disclaimer|does|"
    r"doctrines|for|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|line|more|notices?|of|on|or|"
    r"owners?|ownership|patent|permission|resulting|rights?|statements?|status|that|those|to|treaty|under|where)\b)|\(c\)[ \t]*+(copyright|[0-9])|©|all rights reserved)[^\n]*+")


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, punctuation and spelling variants."""
    plain = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in EQUIVALENT:
        plain = F.regexp_replace(plain, pattern, spelling)
    return F.trim(plain)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def _editions(spdx: str, text: str) -> list[str]:
    """A full text as it is usually copied: under each of its names, and without what
    stands around the terms (advice on use, in front of or after them)."""
    terms = [text, text.split("END OF TERMS AND CONDITIONS")[0]]
    terms.append(terms[1] + "END OF TERMS AND CONDITIONS")
    if len(parts := re.split(r"(?m)^={20,}$", text)) > 2:
        terms.append(parts[2])
    return terms + [f"{name}\n{t}" for name in NAMES[spdx] for t in terms]


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest, licence`` of all full texts and notices this module names."""
    rows = [(spdx, text) for spdx, full in FULL_TEXTS.items()
            for text in _editions(spdx, full)]
    rows += [(spdx, notice.format(name)) for spdx, names in NAMES.items()
             for name in (*names, spdx) for notice in NOTICES]
    return spark.createDataFrame(rows, "licence string, text string") \
        .select(digest(F.col("text")).alias("digest"), "licence").distinct()


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, licence, whole_text, n_lines`` for every licence that a document carries.

    ``whole_text`` tells that the document is the licence and nothing else; ``n_lines`` counts
    the lines that are the licence by themselves.  Null and empty texts carry none.  Rows
    that repeat an id count as one document.  ``known`` may hold any number of licences.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .where(F.length("text") > 0)
    units = F.filter(F.split("text", "\n", -1), lambda line: F.trim(line) != "")
    parts = rows.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole"))),
        F.transform(units, lambda u: F.struct(u.alias("part"), F.lit(False).alias("whole"))))))
    # Computed before the join's null filter, which would otherwise compute it once more.
    parts = evaluate_once(parts.select("doc_id", "col.whole", "col.part"),
                          digest=digest(F.col("part"))).drop("part")
    return (parts.join(known, "digest").groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole_text"),
                 F.count_if(~F.col("whole")).alias("n_lines")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents carry."""
    return find_licences(read_table(spark, tables_dir, "documents"))
