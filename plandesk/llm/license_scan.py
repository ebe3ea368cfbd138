"""Recognise licence texts by canonical digests.

A text and each of its lines are put into a canonical form: lower case, without
punctuation or copyright lines, with one spelling for words that licences write
differently.  Their digests are joined to those of known licence texts: the full
texts of the licences in :data:`TITLES`, and the one-line :data:`NOTICES`.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full texts without their titles, one file per licence.
TEXTS = Path(__file__).with_name("licenses")
GNU = "GNU {} General Public License Version {}"
#: Titles that the full texts may have; each is also known without one.
TITLES = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License Version 2.0, January 2004",
    ],
    "Artistic-1.0-Perl": ["The Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "The BSD 3-Clause License",
        "New BSD License",
        "Modified BSD License",
        "BSD License",
        "The BSD License",
    ],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": [GNU.format("", "1, February 1989")],
    "GPL-2.0": [GNU.format("", "2, June 1991")],
    "GPL-3.0": [GNU.format("", "3, 29 June 2007")],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "LGPL-2.0": [GNU.format("Library", "2, June 1991")],
    "LGPL-2.1": [GNU.format("Lesser", "2.1, February 1999")],
    "LGPL-3.0": [GNU.format("Lesser", "3, 29 June 2007")],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "(The MIT License)"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License Version 1.1 - 26 February 2007"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: Advice on applying a licence follows this line, and is often left out.
LAST_LINE = "END OF TERMS AND CONDITIONS"

#: Notices that name a licence in a line.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Other spellings of words in licences, and the one that counts.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "and or distribute": "and distribute",
    "https": "http",
}
#: A line that says whose work it is.  Licences also speak of "copyright holders"
#: and the like, which may begin a line.
OWNER_LINE = (
    r"(?m)^\W*(?:copyright\b(?!\W+(?:holders?|owners?|ownership|notices?|laws?|lines?|disclaimers?|interests?"
    r"|licen[sc]es?|patent|statement|treaty|permission|doctrines|resulting|including|and|or|on|of|also|like|those"
    r"|are|if|more|then|the (?:software|library))\b)|\(c\).{0,80}\b\d{4}\b|©).*$|^\W*all rights reserved\W*$"
)
#: Places of a licence where its users put their own names, and what counts there.
NAMES = {
    r"neither the names? of .{1,300}? may be used to endorse": "neither the name of the holder may be used to endorse",
    r"software is provided by .{1,300}? as is": "software is provided by the holder as is",
    r"in no event shall .{1,300}? be liable": "in no event shall the holder be liable",
    r"(?:51 franklin st|59 temple pl|675 mass ave).{1,40}? ma \d+(?: \d+)?(?: usa)?": "",
}


def canonical(text: Column) -> Column:
    """The form in which texts that differ only in layout and spelling are equal."""
    text = F.regexp_replace(F.lower(text), OWNER_LINE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    for named, usual in NAMES.items():
        text = F.regexp_replace(text, named, usual)
    return F.trim(F.regexp_replace(text, " +", " "))


def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts, in each of the usual forms.

    Forms differ in their title, in whether the advice at the end is there, and in
    whether the clauses of the short licences are numbered.
    """
    found = []
    for name, titles in TITLES.items():
        text = (TEXTS / f"{name}.txt").read_text(encoding="utf-8")
        forms = {text}
        if LAST_LINE in text:
            terms = text[: text.index(LAST_LINE)]
            forms |= {terms, terms + LAST_LINE}
        if name.startswith("BSD"):
            forms.add(re.sub(r"(?m)^\d\. ", "", text))
        found += [(name, f"{title}\n\n{form}") for form in sorted(forms) for title in ("", *titles)]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """Full texts and notices as ``license`` and ``text``."""
    return spark.createDataFrame(full_texts() + NOTICES, "license string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``id``, ``license`` and ``whole`` for each licence found in ``docs`` (``id``, ``text``).

    ``licenses`` has ``license`` and ``text``.  ``whole`` is true if the entire
    text is a licence, and false if one of its lines is.  Each document lists a
    licence once.  Null texts and texts without letters or digits have none.
    """
    lines = F.transform(
        F.split("text", r"\R"), lambda line: F.struct(canonical(line).alias("form"), F.lit(False).alias("whole"))
    )
    entire = F.array(F.struct(canonical(F.col("text")).alias("form"), F.lit(True).alias("whole")))
    parts = docs.where("text IS NOT NULL").select("id", F.inline(F.concat(entire, lines)))
    parts = parts.where("form <> ''").select("id", "whole", F.sha2("form", 256).alias("digest"))
    digests = licenses.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()
    return parts.join(digests, "digest").groupBy("id", "license").agg(F.max("whole").alias("whole"))
