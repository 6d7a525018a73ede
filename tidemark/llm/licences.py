"""Licence scans by digests of canonical texts.

Texts that differ only in case, punctuation, copyright lines or equivalent
spellings have one canonical form. Whole texts, and each of their lines, are
looked up by its digest among known licences and notices.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same, each with the one kept.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense", "organisation": "organization",
              "favour": "favor", "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "whilst": "while", "copyright holder": "copyright owner"}

#: Short notices and licence texts by identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]


#: Identifiers that source files name in a line such as "SPDX-License-Identifier: MIT". GNU ones may go on with "-only", "-or-later" or "+".
IDENTIFIERS = """0BSD AFL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0
EUPL-1.2 ISC MIT MIT-0 MPL-1.1 MPL-2.0 NCSA OFL-1.1 PostgreSQL Unlicense WTFPL Zlib""".split()
GNU_IDENTIFIERS = "AGPL-3.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0".split()

# Lines that name who holds the copyright, with or without a year. The words left out follow "copyright" where a licence's own text breaks into lines.
_HOLDER_LINE = (r"^[\s\p{Punct}]*(?:copyright\s*(?:\(c\)|©|[0-9])|copyright:?\s+(?!(?:also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|is|laws?|licen[cs]es?|like"
                r"|lines?|notices?|of|on|or|owners?|ownership|patent|permission|protection|resulting|statements?|the|those|to|treaty)\b)\p{L}|\(c\)\s|©|all rights reserved).*$")

#: Whole licence texts, named by identifier; what follows "+" tells texts of one licence apart.
TEXTS = Path(__file__).with_name("licence_texts")
#: Titles that often stand above texts that have none of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License"],
}
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA")
#: Addresses of the Free Software Foundation in copies of its licences from different years.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def _versions(licence: str, text: str) -> set[str]:
    """The forms in which a whole licence text is passed on: with other addresses, a title, list marks, or without its appendix."""
    forms = {text} | {_ADDRESS.sub(address, text) for address in ADDRESSES}
    forms |= {re.sub("https?://", scheme, form) for form in forms for scheme in ("http://", "https://")}
    for form in list(forms):
        before, end, _ = form.partition("END OF TERMS AND CONDITIONS")
        forms |= {before, before + end}
    forms |= {re.sub(r"(?m)^[0-9]\. (?=Redistributions|Neither)", "* ", form) for form in forms}
    return forms | {f"{title}\n\n{form}" for title in TITLES.get(licence, []) for form in forms}


def known_texts() -> list[tuple[str, str]]:
    """Common notices and whole licence texts, as (licence, text)."""
    whole = [(licence, text) for licence, text in KNOWN if "\n" in text]
    whole += [(path.stem.split("+")[0], path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    tags = [(name, name) for name in IDENTIFIERS] + [(name, name + end) for name in GNU_IDENTIFIERS for end in ("", "-only", "-or-later")]
    return KNOWN + [(licence, f"SPDX-License-Identifier: {tag}") for licence, tag in tags] + [(licence, form) for licence, text in whole for form in sorted(_versions(licence, text))]


def _plain_lines(text: Column) -> Column:
    """Lines in lower case with one space for every run of punctuation and white space; copyright lines and empty ones are left out."""
    def plain(line: Column) -> Column:
        kept = F.regexp_replace(line, _HOLDER_LINE, " ")
        return F.trim(F.regexp_replace(kept, r"[\s\p{Punct}\p{Pd}\p{Pi}\p{Pf}]+", " "))

    return F.filter(F.transform(F.split(F.lower(text), "\n"), plain), lambda line: line != "")


def _in_one_spelling(plain: Column) -> Column:
    plain = F.concat(F.lit(" "), plain, F.lit(" "))
    for other, kept in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {kept} "))
    return F.trim(plain)


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, with one space for every run of punctuation and white space, in one spelling."""
    return _in_one_spelling(F.array_join(_plain_lines(text), " "))


def scan_licences(documents: DataFrame, known: DataFrame | None = None, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find known licences in documents.

    ``known`` has ``licence`` and ``text``; the default holds common notices and whole licences.
    Returns one row per document: the id column, ``whole_text`` (the licence that
    the document is, or null) and ``licences`` (all whose text is the document or
    one of its lines, sorted). Null and empty texts have none. Other columns are
    ignored.
    """
    known = known if known is not None else documents.sparkSession.createDataFrame(known_texts(), "licence string, text string")
    digests = known.where(canonical(F.col("text")) != "").select(F.sha2(canonical(F.col("text")).cast("binary"), 256).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))
    unit = lambda whole, plain: F.struct(F.lit(whole).alias("whole"), plain.alias("plain"))
    texts = documents.select(F.col(id_column).alias("id"), _plain_lines(F.col(text_column)).alias("lines"))
    units = (texts.select("id", F.inline(F.concat(F.array(unit(True, F.array_join("lines", " "))), F.transform(F.array_distinct("lines"), lambda line: unit(False, line)))))
             .select("id", "whole", F.sha2(_in_one_spelling(F.col("plain")).cast("binary"), 256).alias("digest")))
    found = units.join(digests, "digest").groupBy("id").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"), F.array_sort(F.collect_set("licence")).alias("licences"))
    return documents.select(F.col(id_column).alias("id")).join(found, "id", "left").select(F.col("id").alias(id_column), "whole_text", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))
