"""Known licence texts in documents, found by their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and spelling. With these normalised, equal texts have equal digests, and a hash
join with the digests of the known texts finds them. Three kinds of text are
looked up: whole documents, their lines, and, wherever a document holds the first
words of a licence, as much text from there as that licence has.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal; the right one stands for both.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "organisation": "organization",
    "favour": "favor", "v2": "version 2", "v3": "version 3", "noninfringement": "non infringement",
}

#: Licence notices of one line.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
}

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""

NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts, without title and copyright line.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + WARRANTY,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

""" + ISC_WARRANTY,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

""" + ISC_WARRANTY,
    "BSD-2-Clause": CONDITIONS + BSD_WARRANTY,
    "BSD-3-Clause": CONDITIONS + NO_ENDORSEMENT + BSD_WARRANTY,
}

TITLES = {"MIT": "MIT License", "ISC": "ISC License", "0BSD": "BSD Zero Clause License", "BSD-2-Clause": "BSD 2-Clause License",
          "BSD-3-Clause": "BSD 3-Clause License"}

#: Longer texts lie in files. Between these marks their copies agree; titles, addresses and appendices differ.
FILES = {
    "Apache-2.0": ("1. Definitions.", "END OF TERMS"), "GPL-2.0": ("Preamble", "END OF TERMS"), "GPL-3.0": ("Preamble", "END OF TERMS"),
    "LGPL-2.1": ("Preamble", "END OF TERMS"), "LGPL-3.0": ("This version of the GNU Lesser", None),
    "MPL-2.0": ("1. Definitions", "Exhibit A - "), "CC0-1.0": ("Statement of Purpose", None),
}

#: What follows the word in sentences about copyright, whose lines stay wherever they break.
ABOUT = (r"\W*(?:also|and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|license|like|line|notices?|on|or|owner\w*|patent|"
         r"permission|statements?|the\s+(?:software|library)|those|treaty)\b")


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, with runs of anything but letters and digits as one space.

    A copyright line begins with the word or sign and names a year or a holder
    ("Copyright (c) 2020 A. Author"); a sentence about copyright stays.
    """
    plain = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n©]*(?:copyright\b(?!{ABOUT})|©|\(c\)\s(?!you\b|under\b))[^\n]*$", " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for known, spelling in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {known} "), F.lit(f" {spelling} "))
    return F.trim(plain)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def without_holders(plain: Column) -> Column:
    """A canonical text whose BSD conditions have neither numbers nor the names of their holders."""
    named = plain
    for pattern, same in [
        (r"\ball rights reserved (?=redistribution and use)", ""),
        (r"\b\d (?=redistributions (?:of source|in binary)|neither the name of)", ""),
        (r"\bneither the name of .{1,200}? nor the names of (?:its|their|any) contributors", "neither the name of the holder nor its contributors"),
        (r"\bsoftware is provided by .{1,200}? as is and any", "software is provided by the holder as is and any"),
        (r"\bin no event shall .{1,200}? be liable for any direct", "in no event shall the holder be liable for any direct"),
    ]:
        named = F.regexp_replace(named, pattern, same)
    return F.when(F.contains(plain, F.lit("redistribution and use in source")), named).otherwise(plain)


def known_digests(spark: SparkSession) -> DataFrame:
    """The known texts: ``digest``, ``license_id``, the canonical ``known`` and ``titled`` text, and whether it is ``whole``.

    A notice isn't whole: it counts only as a line or document of its own.
    """
    rows = [(name, notice, notice, False) for name, notices in NOTICES.items() for notice in notices]
    rows += [(name, body, f"{TITLES[name]}\n\n{body}", True) for name, body in TEXTS.items()]
    for name, (begin, end) in FILES.items():
        text = files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")
        rows.append((name, text[text.index(begin):text.index(end) if end else None], text, True))
    plain = spark.createDataFrame(rows, "license_id string, known string, titled string, whole boolean").select(
        "license_id", canonical(F.col("known")).alias("known"), canonical(F.col("titled")).alias("titled"), "whole")
    named = plain.select("license_id", *[without_holders(F.col(c)).alias(c) for c in ("known", "titled")], "whole")
    return named.withColumn("digest", F.sha2(F.col("known").cast("binary"), 256)).dropDuplicates(["digest"])


def openings(known: DataFrame, words: int = 8) -> Column:
    """An array with the first words and the length of what follows them, of each known text that may lie inside others.

    ``known`` is a list of licences, small enough for the driver.
    """
    first = F.concat(F.lit(" "), F.substring_index("known", " ", words), F.lit(" "))
    rows = known.where("whole").select(first.alias("first"), (F.length("known") + 2 - F.length(first)).alias("rest")).distinct().collect()
    listed = [F.struct(F.lit(r["first"]).alias("first"), F.lit(r["rest"]).alias("rest")) for r in sorted(rows)]
    return F.array(*listed) if listed else F.array().cast("array<struct<first:string,rest:int>>")


def parts(plain: Column, known: DataFrame) -> Column:
    """Digests of the parts of a canonical text that begin as a known licence does and are as long."""
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    begun = F.filter(openings(known), lambda o: F.contains(padded, o["first"]))
    after = lambda o: F.slice(F.split(padded, o["first"]), 2, 1 << 30)
    cut = lambda o: F.transform(after(o), lambda text: F.sha2(F.trim(F.concat(o["first"], F.substring(text, F.lit(1), o["rest"]))).cast("binary"), 256))
    return F.array_distinct(F.flatten(F.transform(begun, cut)))


def scan(docs: DataFrame, known: DataFrame, key: str = "doc_id") -> DataFrame:
    """A row per licence text found: ``key``, ``scope``, ``line``, ``license_id``, ``digest``.

    ``scope`` is ``text`` for a document that is a licence, ``part`` for one that
    holds the whole text of a licence among other text, and ``line`` for a line
    that is one, numbered from 1. Null and empty texts have none. Repeated rows
    are looked up each for itself.
    """
    there = docs.where("text IS NOT NULL").select(key, "text")
    titled = known.select("digest", F.sha2(F.col("titled").cast("binary"), 256).alias("_digest"))
    alone = F.broadcast(titled.union(known.select("digest", "digest")).distinct())
    plain = there.select(key, without_holders(canonical(F.col("text"))).alias("_plain"))
    looked = plain.select(key, F.sha2(F.col("_plain").cast("binary"), 256).alias("_digest"), parts(F.col("_plain"), known).alias("_parts"))
    is_one = F.col("digest").isNotNull()
    found = looked.join(alone, "_digest", "left").select(
        key, F.when(is_one, "text").otherwise("part").alias("scope"), F.when(is_one, F.array("digest")).otherwise(F.col("_parts")).alias("_found"))
    texts = found.select(key, "scope", F.explode("_found").alias("digest")).join(F.broadcast(known), "digest").where("scope = 'text' OR whole").select(
        key, "scope", F.lit(None).cast("long").alias("line"), "license_id", "digest")
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct((i + 1).cast("long").alias("line"), x.alias("part")))
    lines = there.where(F.contains(F.col("text"), F.lit("\n"))).select(F.col(key), F.explode(numbered).alias("_line"))
    stated = lines.select(key, F.col("_line.line").alias("line"), digest(F.col("_line.part")).alias("digest")).join(
        F.broadcast(known), "digest").select(key, F.lit("line"), "line", "license_id", "digest")
    return texts.union(stated)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All licence texts and notices in the documents."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"), known_digests(spark))
