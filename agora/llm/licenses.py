"""Find texts that are known licences or licence notices, whatever their typography.

A text is brought to a canonical form: copyright lines, case, punctuation and
spelling variants are evened out, and names of holders where a licence has them in
its sentences. The digest of that form is joined with the digests of the known
texts, so only whole texts match, not texts that quote them.

The full texts of common licences lie beside this module. They go round in several
wordings, with other addresses or without the closing advice, so the known texts
hold each of these.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices and short licences known by default: SPDX identifier and text.
KNOWN_LICENSES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
)

#: A known text of more characters than this is a licence, not a notice.
NOTICE_CHARS = 200

#: Full texts of licences, in files named by SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("license_texts")
#: Headings of licences whose text has none of its own.
HEADINGS = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": (
        "BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
        "BSD License", "The BSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
        "BSD License", "The BSD License",
    ),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "This software is released under the MIT license:"),
    "Zlib": ("zlib License", "The zlib License", "zlib/libpng License"),
}
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
#: Ways in which copies of a licence differ: patterns and what other copies have there, all at once.
OTHER_WORDINGS = (
    ((r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"),),
    ((r"\s*END OF TERMS AND CONDITIONS\s*\Z", ""),),
    ((r"https:", "http:"),),
    ((r"http:", "https:"),),
    ((r"gnu\.org/licenses/why-not-lgpl", "gnu.org/philosophy/why-not-lgpl"),),
    ((r"(?m)^\d\. (?=Redistributions of|Redistributions in|Neither the name)", ""),),
    ((_ADDRESS, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),),
    ((_ADDRESS, "675 Mass Ave, Cambridge, MA 02139, USA"),),
    (
        (rf"write to the Free Software\s+Foundation, Inc\.,\s+{_ADDRESS}", "see <https://www.gnu.org/licenses/>"),
        (_ADDRESS, "<https://fsf.org/>"), ("Ty Coon", "Moe Ghoul"),
    ),
    ((r"GNU Lesser(?=\s+General\s+Public\s+License\s+instead)", "GNU Library"),),
)

#: Lines that name the holder of a copyright, in lower case.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(copyright|©|\(c\))[^\S\n]*(\(c\)|©|by|holder:|\d{4}).*$"
    r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
)
#: The same without sign or year, where they begin a paragraph; no known licence has a paragraph that begins so.
COPYRIGHT_PARAGRAPH = r"(?m)(?<!\S[ \t\r]{0,3}\n)^[^\p{L}\p{N}\n]*copyright\s(?!holder).*$"
#: Spellings that count as equal, by patterns over lower-case words and what they become.
EQUAL_SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bcopyright\sowner", "copyright holder"),
    (r"\bnon\scommercial\b", "noncommercial"),
    (r"\bsub\slicense", "sublicense"),
    (r"\bper\scent\b", "percent"),
    (r"\bwhilst\b", "while"),
    (r"\b(fav|lab|hon|behavi)our", "$1or"),
    (r"(organ|author|real|recogn|util|capital|initial)is(e|ing|ation)", "$1iz$2"),
)
#: Sentences in which a licence names its holder, by patterns over the canonical form. Each
#: begins with fixed words, which are searched for quickly.
HOLDER_SENTENCES = (
    (r"neither the name .{1,200}? nor the names of .{1,80}? may be used", "neither the name nor the names of contributors may be used"),
    (r"this software is provided by .{1,200}? as is", "this software is provided as is"),
    (r"in no event shall .{1,200}? be liable", "in no event shall anyone be liable"),
)


def canonical_lines(text: Column) -> Column:
    """Lower-case words of a licence text in their canonical spelling, still in lines."""
    lower = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_PARAGRAPH, ""), COPYRIGHT_LINE, "")
    words = F.regexp_replace(lower, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, same in EQUAL_SPELLINGS:
        words = F.regexp_replace(words, pattern, same)
    return words


def one_line(lines: Column) -> Column:
    """The canonical form of a whole text: its words with single spaces."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def without_holders(plain: Column) -> Column:
    """The canonical form with the same words for every holder."""
    for pattern, same in HOLDER_SENTENCES:
        plain = F.regexp_replace(plain, pattern, same)
    return plain


def _reworded(text: str, changes: tuple[tuple[str, str], ...]) -> str:
    for pattern, other in changes:
        text = re.sub(pattern, other, text)
    return text


def known_licenses() -> list[tuple[str, str]]:
    """``license, text`` of the notices and of all wordings of the full texts."""
    texts = [*KNOWN_LICENSES, *((file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt")))]
    found = set()
    for name, text in texts:
        wordings = {text}
        for changes in OTHER_WORDINGS:
            wordings |= {_reworded(wording, changes) for wording in wordings}
        if len(text) > NOTICE_CHARS:
            wordings |= {f"{heading}\n{wording}" for heading in HEADINGS.get(name, ()) for wording in wordings}
        found |= {(name, wording) for wording in wordings}
    return sorted(found)


def known_digests(licenses: DataFrame) -> DataFrame:
    """``digest, license``: the canonical digests of ``license, text`` rows, each once."""
    return (
        licenses.select("license", without_holders(one_line(canonical_lines(F.col("text")))).alias("plain")).where("plain <> ''")
        .groupBy(F.sha2("plain", 256).alias("digest"))
        .agg(F.min("license").alias("license"))
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id, whole_license, notices`` for every document.

    ``whole_license`` is the licence whose text the whole document is, or null.
    ``notices`` are the sorted licences whose text is a whole line of it. Null
    and empty texts have neither. Repeated rows of one ``doc_id`` are returned
    as often as they come, each with what any of them has.
    """
    plain = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = F.concat(F.array(one_line(F.col("lines"))), F.transform(F.split("lines", "\n"), lambda line: F.trim(line)))
    found = (
        plain.select("doc_id", F.posexplode(texts).alias("place", "plain")).where("plain <> ''")
        .select("doc_id", (F.col("place") == 0).alias("whole"), F.sha2(without_holders(F.col("plain")), 256).alias("digest"))
        .join(known_digests(licenses), "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "whole_license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in every document under ``folder``."""
    licenses = spark.createDataFrame(known_licenses(), "license string, text string")
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), licenses)


def document_licenses_sql() -> str:
    """The licences of documents in SQL, for texts without spelling variants and with the holders of the known texts."""

    def plain(text: str) -> str:
        return re.sub(r"[\W_]+", " ", regex.sub(COPYRIGHT_LINE, "", text.lower())).strip()

    digests = {hashlib.md5(plain(text).encode()).hexdigest(): name for name, text in reversed(known_licenses())}
    known = ", ".join(f"('{name}', '{digest}')" for digest, name in digests.items())
    return f"""
WITH texts AS (
    SELECT doc_id, regexp_replace(lower(text), '{COPYRIGHT_LINE}', '', 'g') AS text FROM documents
), parts AS (
    SELECT doc_id, true AS whole, text AS part FROM texts
    UNION ALL SELECT doc_id, false, unnest(string_split(text, chr(10))) FROM texts
), known(license, digest) AS (
    VALUES {known}
), found AS (
    SELECT doc_id, min(license) FILTER (whole) AS whole_license, list_sort(list(DISTINCT license) FILTER (NOT whole)) AS notices
    FROM parts JOIN known ON digest = md5(trim(regexp_replace(part, '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')))
    GROUP BY doc_id
)
SELECT doc_id, whole_license, coalesce(notices, CAST([] AS VARCHAR[])) AS notices
FROM documents LEFT JOIN found USING (doc_id)
"""
