"""Licence notices in texts, by the likeness of their word pairs to known ones.

The likeness of two texts is the Dice coefficient of their sets of word pairs.
A template is compared with windows of its own size, laid so that a pair that it
has only once falls on the same pair of the text. A window cannot reach the limit
without most of the template's pairs, so most texts need no comparison.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LIKENESS = 0.8
MATCHES = "array<struct<lead: int, likeness: double, license: string, start: int, end: int>>"

_WITHOUT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.")
_ISC_DISCLAIMER = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")


def _whole(name: str) -> str:
    return files(__package__).joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")


def _gnu(name: str, title: str, version: str, works: Sequence[str] = ("program",), of: str = " of the License",
         with_text: bool = True) -> tuple[str, ...]:
    """The notices that name a GNU licence, and its text."""
    return (f"This work is licensed under the GNU {title}, version {version}.", *[
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as "
        f"published by the Free Software Foundation, either version {version}{of}, or (at your option) any later version."
        for work in works], *([_whole(name)] if with_text else []))


def _creative_commons(short: str, title: str) -> tuple[str, ...]:
    return (f"Licensed under CC {short} 4.0.",
            f"This work is licensed under a Creative Commons {title} 4.0 International License.")


#: Notices by which texts name their licence, and licences in full.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
        _whole("Apache-2.0")),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.", _MIT_GRANT,
        _MIT_GRANT + " The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software. " + _WITHOUT_WARRANTY),
    "MIT-0": (_MIT_GRANT.replace(", subject to the following conditions:", ". ") + _WITHOUT_WARRANTY,),
    "GPL-1.0": _gnu("GPL-1.0", "General Public License", "1", of=""),
    "GPL-2.0": _gnu("GPL-2.0", "General Public License", "2"),
    "GPL-3.0": _gnu("GPL-3.0", "General Public License", "3"),
    "LGPL-2.0": _gnu("LGPL-2.0", "Library General Public License", "2", ("library", "program")),
    "LGPL-2.1": _gnu("LGPL-2.1", "Lesser General Public License", "2.1", ("library", "program")),
    "LGPL-3.0": _gnu("LGPL-3.0", "Lesser General Public License", "3", ("library", "program")),
    # Known by its notices only; its text differs from that of the GPL-3.0 in one section.
    "AGPL-3.0": _gnu("AGPL-3.0", "Affero General Public License", "3", with_text=False),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", _BSD_CONDITIONS + _BSD_NAMES,
                     _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    "ISC": ("Licensed under the ISC License.", _ISC_GRANT, _ISC_GRANT + _ISC_DISCLAIMER),
    "0BSD": (_ISC_GRANT.split(", provided")[0] + "." + _ISC_DISCLAIMER,),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        _whole("MPL-2.0")),
}


def _pairs_in_order(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def template_pairs(text: str) -> list[str]:
    return sorted(set(_pairs_in_order(text)))


def fewest_shared(n_pairs: int, min_likeness: float) -> int:
    """How many of a template's pairs any text has that reaches the likeness."""
    # A text with s of n pairs has at least s itself, so its likeness is at most 2 s / (s + n).
    return max(1, math.ceil(n_pairs * min_likeness / (2 - min_likeness) - 1e-9))


def telling_pairs(text: str, min_likeness: float) -> list[str]:
    """The longest pairs of a template, so many that no text reaches the likeness without one of them."""
    pairs = sorted(template_pairs(text), key=lambda p: (-len(p), p))
    return pairs[:len(pairs) - fewest_shared(len(pairs), min_likeness) + 1]


def word_pairs(text: Column) -> Column:
    """The pairs of successive words of a text, in order; case and punctuation do not matter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^a-z0-9]+", " ")), " ")
    return _with(words, lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1),
                                             lambda a, b: F.concat(a, F.lit(" "), b)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _listed(pairs: Sequence[str]) -> Column:
    """An array of pairs, made from a single literal."""
    return F.split(F.lit(",".join(pairs)), ",")


def _template(name: str, text: str, min_likeness: float) -> Column:
    order = _pairs_in_order(text)
    times = Counter(order)
    return F.struct(F.lit(name).alias("license"), _listed(sorted(times)).alias("pairs"),
                    _listed([p if times[p] == 1 else "" for p in order]).alias("marks"),
                    F.lit(fewest_shared(len(times), min_likeness)).alias("fewest"))


def _matches(pairs: Column, hits: Column, template: Column, min_likeness: float) -> Column:
    """Windows of a text that are like the template. ``hits`` are the text's pairs that any template has."""
    size = F.size(template["marks"])
    last = F.greatest(F.size(pairs) - size, F.lit(0))
    marks = F.filter(F.transform(hits, lambda h: F.struct(
        h["at"].alias("at"), F.array_position(template["marks"], h["pair"]).cast("int").alias("place"))), lambda m: m["place"] > 0)
    starts = F.array_distinct(F.transform(marks, lambda m: F.greatest(F.least(m["at"] - m["place"] + 1, last), F.lit(0))))

    def compared(start: Column) -> Column:
        window = F.slice(pairs, start + 1, size)
        return _with(window, lambda w: _with(F.struct(
            F.size(F.array_distinct(w)).alias("own"), F.array_intersect(w, template["pairs"]).alias("shared")), lambda c: F.struct(
            # Shared pairs less those that only one side has: of two templates, the longer and closer one gets more.
            (3 * F.size(c["shared"]) - c["own"] - F.size(template["pairs"])).alias("lead"),
            (2 * F.size(c["shared"]) / (c["own"] + F.size(template["pairs"]))).alias("likeness"),
            template["license"].alias("license"),
            (start + F.array_position(w, F.get(c["shared"], F.lit(0))).cast("int") - 1).alias("start"),
            (start + F.array_position(w, F.get(c["shared"], F.size(c["shared"]) - 1)).cast("int")).alias("end"))))

    enough = F.size(F.array_intersect(F.transform(hits, lambda h: h["pair"]), template["pairs"])) >= template["fewest"]
    return F.when((F.size(hits) >= template["fewest"]) & enough, F.filter(
        F.transform(starts, compared), lambda m: m["likeness"] >= min_likeness)).otherwise(F.array().cast(MATCHES))


def _best_of_each_passage(matches: Column) -> Column:
    """Matches that overlap none with a greater lead that stays."""
    def judged(kept: Column, match: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < match["end"]) & (match["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(match)))
    return F.aggregate(F.sort_array(matches, asc=False), F.array().cast(MATCHES), judged)


def find_licenses(docs: DataFrame, text_col: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Every row of ``docs`` with an array column ``licenses`` of ``license`` and ``likeness``, by name.

    Notices are found anywhere in the text; case, punctuation, line breaks and
    comment signs do not matter. Of licences with similar words, a passage counts
    for the closest only. The column replaces one of that name; all other
    columns stay. Null and empty texts have no licences.
    """
    listed = [(name, text) for name, texts in templates.items() for text in texts]
    known = F.array(*[_template(name, text, min_likeness) for name, text in listed])
    telling = _listed(sorted({p for _, text in listed for p in telling_pairs(text, min_likeness)}))
    every = _listed(sorted({p for _, text in listed for p in template_pairs(text)}))

    def found(pairs: Column) -> Column:
        hits = _with(F.array_intersect(pairs, every), lambda common: F.filter(
            F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
            lambda h: F.array_contains(common, h["pair"])))
        matches = _best_of_each_passage(_with(hits, lambda h: F.flatten(
            F.transform(known, lambda t: _matches(pairs, h, t, min_likeness)))))
        return F.when(F.arrays_overlap(pairs, telling), matches).otherwise(F.array().cast(MATCHES))

    matches = _with(word_pairs(F.coalesce(F.col(text_col), F.lit(""))), found)
    return docs.withColumn("licenses", matches).withColumn("licenses", F.transform(
        F.array_sort(F.array_distinct(F.transform("licenses", lambda f: f["license"]))), lambda name: F.struct(
            name.alias("license"), F.array_max(F.transform(F.filter("licenses", lambda f: f["license"] == name),
                                                           lambda f: f["likeness"])).alias("likeness"))))
