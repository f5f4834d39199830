"""Licences in documents by digests of canonical texts.

A text is brought into a canonical form (case, punctuation, white space,
copyright lines and equivalent spellings) and its SHA-256 is joined with the
digests of known licences and licence notices. Both whole documents and their
single lines are looked up, so a notice within a longer text is found too.

Only built-in functions are used.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the"
    ' "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,'
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF'
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY"
    " CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE"
    " SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF'
    " MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES"
    " WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF"
    " OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"
    " and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
    " without specific prior written permission.",
]
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,'
    " THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR"
    " CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF"
    " LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS"
    " SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _bsd(conditions: int, mark: str = "{}. ") -> str:
    """The text with that many conditions, each after its number or a sign."""
    terms = "\n".join(mark.format(i) + text for i, text in enumerate(_BSD_CONDITIONS[:conditions], 1))
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    return f"{start}\n{terms}\n{_BSD_WARRANTY}"


#: Full texts of short licences, each after its title.
LICENCE_TEXTS = [
    (
        "MIT",
        f"MIT License\n{_MIT_GRANT}, subject to the following conditions:\nThe above copyright notice and this permission notice shall be included in"
        f" all copies or substantial portions of the Software.\n{_MIT_WARRANTY}",
    ),
    ("MIT-0", f"MIT No Attribution\n{_MIT_GRANT}.\n{_MIT_WARRANTY}"),
    ("ISC", f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"BSD Zero Clause License\n{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    *[(f"BSD-{n}-Clause", f"BSD {n}-Clause License\n{_bsd(n, mark)}") for n in (2, 3) for mark in ("{}. ", "* ")],
]

#: Other titles under which the short licences stand.
TITLES = {
    "MIT": ["The MIT License (MIT)", "MIT License (Expat)", "Expat License", "MIT"],
    "MIT-0": ["MIT-0", "MIT-0 License", "MIT No Attribution License"],
    "ISC": ["ISC", "The ISC License (ISC)"],
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD License", "Simplified BSD License", "2-Clause BSD License", "The BSD 2-Clause License (BSD-2-Clause)", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": [
        "BSD License", "New BSD License", "Modified BSD License", "3-Clause BSD License", "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License',
    ],
}
#: Words that differ between usual copies of one text.
OTHER_WORDS = {
    "BSD-2-Clause": [("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")],
    "BSD-3-Clause": [("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"), ("the copyright holder nor", "the copyright owner nor")],
    "Apache-2.0": [("http://", "https://"), ("Copyright [yyyy] [name of copyright owner]", ""), ("[yyyy]", "{yyyy}")],
    "MPL-2.0": [("http://", "https://")],
    "GPL-2.0": [("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")],
    "GPL-3.0": [("https://", "http://")],
}
#: Where the terms end and advice on using them starts; many copies stop there.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Names by which notices call a licence.
LICENCE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2"],
    "GPL-3.0": ["GNU General Public License, Version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {kind} {version}"]
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "3.0", "4.0")
    },
}
NOTICES = ["Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Distributed under the {}", "SPDX-License-Identifier: {}"]

#: Words that make no difference, after case and punctuation. Each match takes
#: one of the spaces around it.
IDLE_WORDS = r"\b(?:version|ver|v) ?(?=\d)|(?<=\d) 0\b|\b(?:the|an?)(?: |$)"
EQUAL_SPELLINGS = [("licence", "license"), ("non infringement", "noninfringement")]


def canonical(text: Column) -> Column:
    """The form in which texts are compared."""
    text = F.regexp_replace(text, r"(?im)^[ \t]*(?:copyright\b(?=.*(?:\d{4}|\(c\)|©))|\(c\)|©).*$", " ")
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), IDLE_WORDS, "")
    for spelling, same in EQUAL_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(same))
    return F.btrim(text)


def long_texts() -> list[tuple[str, str]]:
    """Licence ids and full texts of the long licences, stored beside the code."""
    files = sorted(resources.files("sitelens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]


def full_texts() -> list[tuple[str, str]]:
    """Every usual form of the full texts: with each title or none, with and
    without a line on reserved rights, other words and the advice at the end."""
    found = []
    for key, text in LICENCE_TEXTS:
        title, body = text.split("\n", 1)
        found += [(key, f"{start}\n{rights}\n{body}") for start in [title, "", *TITLES[key]] for rights in ("", "All rights reserved.")]
    for key, text in long_texts():
        first = re.match(r"\s*(?:[^\n]+\n)+", text)  # the title's lines
        found += [(key, text), (key, text[first.end() :])]
        if END_OF_TERMS in text:
            terms = text[: text.index(END_OF_TERMS)]
            found += [(key, part) for whole in (terms, terms[first.end() :]) for part in (whole, whole + END_OF_TERMS)]
    for key, changes in OTHER_WORDS.items():
        for old, new in changes:
            found += [(k, text.replace(old, new)) for k, text in found if k == key and old in text]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence ids and the texts and notices known for them."""
    notices = [(key, form.format(name)) for key, names in LICENCE_NAMES.items() for name in [*names, key] for form in NOTICES]
    return spark.createDataFrame(full_texts() + notices, "licence string, text string")


def find_licences(df: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document and licence found: `doc`, `licence`, `whole`
    (true if the entire text is a known one) and `lines`, the number of lines
    that are. `known` has the columns `licence` and `text`, by default those of
    `known_licences`.

    NULL, empty and unknown texts give no row. Rows that share an id are taken
    together; a NULL id is an id like any other."""
    known = known if known is not None else known_licences(df.sparkSession)
    digests = known.where("licence IS NOT NULL").select("licence", canonical(F.col("text")).alias("form")).where("form != ''")
    digests = digests.select("licence", F.sha2("form", 256).alias("digest")).distinct()
    texts = df.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    lines = texts.select("doc", F.explode(F.split("text", "\n")).alias("text"), F.lit(False).alias("whole"))
    wholes = texts.where(F.col("text").contains("\n")).select("doc", "text", F.lit(True).alias("whole"))  # else the only line is the text
    forms = lines.unionByName(wholes).select("doc", "whole", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return forms.join(digests, "digest").groupBy("doc", "licence").agg(F.max("whole").alias("whole"), F.count(F.when(~F.col("whole"), 1)).alias("lines"))


def document_licences(documents: DataFrame) -> DataFrame:
    """Licences found in each document that names or holds one."""
    return find_licences(documents).withColumnRenamed("doc", "doc_id")
