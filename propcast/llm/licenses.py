"""Licence scan by canonical digests, in DataFrame operations.

Texts and known licences are brought to one canonical form: lower case, without
copyright lines and punctuation, and with one spelling for words that mean the
same.  Whole texts, and whole lines for notices, are then joined to the known
licences by digest.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.stored import kept

#: Names under which a notice may put a work, by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL version 3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}

#: Words that follow "copyright" or "(c)" inside a sentence, where a line break may put them first in a line.
SENTENCE_WORDS = (
    "also and are disclaimers? doctrines? holders? if in interests? is laws? licen[cs]es? like line notices? of on or owners? ownership "
    "patents? permissions? protection representations resulting statements? those to treaty under you"
).split()
#: A line that names the holder of a copyright: a year, a sign or a name follows, on the same line.
HOLDER_LINE = (
    r"(?m)^[^\p{L}\n]*(?:\u00a9|copyright[^\p{L}\p{N}\n]*(?:\(c\)|\u00a9)|(?:copyright\b|\(c\))(?=[^\p{L}\p{N}\n]*[\p{L}\p{N}])"
    rf"(?![^\p{{L}}\p{{N}}\n]*(?:{'|'.join(SENTENCE_WORDS)}|the$|the (?:software|library|program|work|licen[cs]es?))\b))[^\n]*$"
)
#: Pattern and the spelling that stands for it, applied in this order to lower-case words with single spaces.
SPELLINGS = (
    (r"\b(?:all )?rights reserved\b ?", ""),
    (r"\blicence", "license"),
    (r"\b(?:this|the) (?:work|software|program|file|project|code) is (?=(?:licensed|released|distributed)\b)", ""),
    (r"\b(?:released|distributed|available) under\b", "licensed under"),
    (r"\bunder the (?:terms|conditions) of\b", "under"),
    (r"\bunder the\b", "under"),
    (r"\bversion (?=\d)", ""),
    (r"\bnon commercial\b", "noncommercial"),
)
#: Every pattern above needs one of these to change a text.
SPELLED_WORDS = ("copyright", "(c)", "\u00a9", "rights", "licen", "released", "distributed", "under", "version", ".0", "commercial")
#: Paragraphs at most that make up a licence's title.
TITLE = 2


def _respelled(words: Column) -> Column:
    for pattern, spelling in SPELLINGS:
        words = F.regexp_replace(words, pattern, spelling)
    return words


def canonical(text: Column) -> Column:
    """``whole``, the canonical text however its lines are broken, and ``lines``, its canonical lines without empty ones.

    NULL is like an empty text.  Texts without any word that a pattern needs skip
    them all.
    """

    def of(low: Column) -> Column:
        needed = reduce(or_, (low.contains(word) for word in SPELLED_WORDS))
        named = F.when(needed, F.regexp_replace(F.regexp_replace(low, HOLDER_LINE, ""), r"\b(\d+)\.0\b", "$1")).otherwise(low)
        lines = F.split(F.regexp_replace(named, r"[^\p{L}\p{N}\n]+", " "), "\n")
        return F.struct(needed.alias("needed"), F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "").alias("lines"))

    def spelled(plain: Column) -> Column:
        whole, lines = F.concat_ws(" ", plain["lines"]), F.split(_respelled(F.concat_ws("\n", plain["lines"])), "\n")
        lines = F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")
        return F.struct(
            F.when(plain["needed"], F.trim(_respelled(whole))).otherwise(whole).alias("whole"),
            F.when(plain["needed"], lines).otherwise(plain["lines"]).alias("lines"),
        )

    low = F.lower(F.coalesce(text, F.lit("")))
    return F.transform(F.transform(F.array(low), of), spelled)[0]


def _forms(text: str) -> list[str]:
    """A licence with and without its title and the advice on its use that follows the terms."""
    paragraphs = re.split(r"\n\s*\n", text.strip())
    starts = [0]
    while starts[-1] < TITLE and len(paragraphs[starts[-1]].split()) < 15 and "copyright" not in paragraphs[starts[-1]].lower():
        starts.append(starts[-1] + 1)
    forms = ["\n\n".join(paragraphs[start:]) for start in starts]
    end = "END OF TERMS AND CONDITIONS"
    return forms + [f.split(end)[0] + last for f in forms if end in f for last in ("", end)]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license``, ``digest`` and ``length`` of the licence texts beside this module and of common notices."""
    folder = Path(__file__).parent / "license_texts"
    texts = [(p.stem, form) for p in sorted(folder.glob("*.txt")) for form in _forms(p.read_text(encoding="utf-8"))]
    texts += [(name, f"Licensed under the {words}.") for name, many in LICENSE_NAMES.items() for words in many]
    known = spark.createDataFrame(texts, "license string, text string").select("license", canonical(F.col("text"))["whole"].alias("text"))
    return kept(known.groupBy(F.sha2("text", 256).alias("digest"), F.length("text").alias("length")).agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that documents are or name.

    Returns per row of ``docs``: ``key``, ``text_digest`` (canonical digest of
    the whole text), ``text_license`` (the licence that the whole text is, else
    NULL) and ``notices`` (sorted identifiers that whole lines put the work
    under).  NULL and empty texts have the digest of "" and no licence.  Rows
    that repeat a key share its notices.
    """
    known = known_licenses(docs.sparkSession)
    lengths = [r.length for r in known.select("length").distinct().collect()]
    short = lambda lines: F.array_distinct(F.filter(lines, lambda line: F.length(line).isin(lengths)))
    form = kept(
        docs.select(F.col(key).alias("key"), canonical(F.col(text)).alias("c")).select(
            "key", F.sha2("c.whole", 256).alias("text_digest"), short(F.col("c.lines")).alias("lines")
        )
    )
    whole = form.select("key", "text_digest")
    found = (
        form.select("key", F.explode("lines").alias("line"))
        .select("key", F.sha2("line", 256).alias("digest"))
        .join(known, "digest")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("license")).alias("notices"))
        .withColumnRenamed("key", "of_key")
    )
    return (
        whole.join(known.select(F.col("digest").alias("text_digest"), F.col("license").alias("text_license")), "text_digest", "left")
        .join(found, F.col("key").eqNullSafe(F.col("of_key")), "left")
        .select(
            F.col("key").alias(key),
            "text_digest",
            "text_license",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        )
    )
