"""Licences of files, from their notices or the nearest directory above that has a licence file.

Each line of a file, each run of up to ``LINES`` adjacent lines and a licence file as a whole are compared
with notice templates by the cosine of TF-IDF vectors. Notices of different licences can differ in one word
only, so the terms of both must agree as well: family, version, variant and "or later". Word weights come from
the number of files that use each template word; words that no template uses weigh as much as words never
seen. SPDX tags name their licence and need no comparison. Files without a notice of their own inherit the
licence of the nearest ancestor directory, found by joining directories, not files.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import settle, text_or_empty

THRESHOLD = 0.8
#: Most lines with words over which a notice may be wrapped.
LINES = 8
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"

_words = re.compile(r"[^\W_]+(?:\.\d+)*\+?").findall


def usual_notices() -> list[tuple[str, str]]:
    """Usual notices, titles and standard file headers by SPDX identifier.

    Words after an ellipsis are not compared; they only tell licences apart that begin alike.
    """
    full, short, notices = [("MIT", "MIT License"), ("MIT-0", "MIT No Attribution License"), ("ISC", "ISC License"), ("0BSD", "Zero-Clause BSD License")], [("MIT", "MIT")], []
    for version in ("1.0", "1.1", "2.0"):
        full += [(f"Apache-{version}", f"Apache License, Version {version}"), (f"Apache-{version}", f"Apache Software License, Version {version}")]
        short += [(f"Apache-{version}", f"Apache {version}")]
        full += [(f"MPL-{version}", f"Mozilla Public License, version {version}")]
        short += [(f"MPL-{version}", f"MPL {version}")]
    for version in ("1.0", "2.0"):
        full += [(f"EPL-{version}", f"Eclipse Public License, version {version}")]
        short += [(f"EPL-{version}", f"EPL {version}")]
        notices += [(f"EPL-{version}", "This program and the accompanying materials are made available under the terms of the "
                                       f"Eclipse Public License {version} which is available at https://www.eclipse.org/legal/epl-{version}/")]
    full += [("BSL-1.0", "Boost Software License, Version 1.0")]
    for clauses, word, other in ((2, "two", "Simplified"), (3, "three", "New"), (4, "four", "Original")):
        full += [(f"BSD-{clauses}-Clause", f"{name} License") for name in (f"BSD {clauses}-Clause", f"{word}-clause BSD", f"{other} BSD")]
        short += [(f"BSD-{clauses}-Clause", f"BSD-{clauses}-Clause")]
    for family, name, version, date in (
            ("GPL", "General", "1.0", "February 1989"), ("GPL", "General", "2.0", "June 1991"), ("GPL", "General", "3.0", "29 June 2007"),
            ("LGPL", "Library General", "2.0", "June 1991"), ("LGPL", "Lesser General", "2.1", "February 1999"),
            ("LGPL", "Lesser General", "3.0", "29 June 2007"), ("AGPL", "Affero General", "3.0", "19 November 2007")):
        number, gnu = version.removesuffix(".0"), f"GNU {name} Public License"
        notices += [(f"{family}-{version}", f"{gnu} Version {number}, {date}")]
        for ending, later, of_header in (("", "", f"{gnu} version {number} as published by the Free Software Foundation"),
                                         ("", "", f"{gnu} as published by the Free Software Foundation, version {number} of the License"),
                                         ("-or-later", " or later", f"{gnu} as published by the Free Software Foundation, either version {number} "
                                                                    "of the License, or (at your option) any later version")):
            spdx = f"{family}-{version}{ending}"
            full += [(spdx, f"{gnu}, version {number}{later}")]
            short += [(spdx, f"{family} {version}{later}"), (spdx, f"{family}v{number}{later}"), (spdx, f"{family} version {number}{later}")]
            notices += [(spdx, f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {of_header}")
                        for thing in ("program", "library")]
        short += [(f"{family}-{version}-or-later", f"{family}v{number}+")]
    for kind, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                       ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
        for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            spdx = f"CC-{kind}-{version}"
            full += [(spdx, f"Creative Commons Attribution{name} {version} {scope} License"), (spdx, f"Creative Commons Attribution{name} {version} License")]
            short += [(spdx, f"CC {kind} {version}")]
            notices += [(spdx, f"https://creativecommons.org/licenses/{kind.lower()}/{version}/"), (spdx, f"Attribution{name} {version} {scope}")]
    short += [("CC0-1.0", "CC0 1.0 Universal"), ("CC0-1.0", "CC0 1.0")]
    notices += [(spdx, phrase.format(name)) for spdx, name in full for phrase in (
        "The {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under the {}",
        "This file is subject to the terms of the {}", "This project is licensed under the {} - see the LICENSE file for details")]
    notices += [(spdx, phrase.format(name)) for spdx, name in short for phrase in (
        "License: {}", "Licensed under {}", "Released under the {} license", "This project is licensed under the {} license")]
    return notices + notices_of_two() + [
        ("Apache-2.0", "Apache License Version 2.0, January 2004"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
        *[(f"BSD-{clauses}-Clause", f"Redistribution and use in source and binary forms, with or without modification, are permitted{more}{later}")
          for clauses, later in ((2, ""), (3, "… endorse or promote products"), (4, "… all advertising materials"))
          for more in ("", " provided that the following conditions are met")],
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies"),
        ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("Unlicense", "This is free and unencumbered software released into the public domain")]




def notices_of_two() -> list[tuple[str, str]]:
    """Notices that name two licences, to choose from (``OR``) or to keep both (``AND``), in the order of their identifiers."""
    permissive = [("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License, version 2.0")]
    copyleft = [(f"{family}-{version}{ending}", f"GNU {name} Public License, version {version.removesuffix('.0')}{later}")
                for family, name, version in (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"))
                for ending, later in (("", ""), ("-or-later", " or later"))]
    notices = [(f" {word} ".join(sorted((a, b))), phrase.format(a=a_name, b=b_name))
               for i, (a, a_name) in enumerate(permissive) for b, b_name in permissive[i + 1:] + copyleft
               for word, phrase in (("OR", "Licensed under the {a} or the {b}"), ("OR", "Licensed under either of {a} or {b} at your option"),
                                    ("OR", "Dual licensed under the {a} or the {b}"), ("AND", "Licensed under the {a} and the {b}"))]
    return notices + [("Apache-2.0 OR MIT", "Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0> "
                                            "or the MIT license <LICENSE-MIT or http://opensource.org/licenses/MIT>, at your option")]


_BSD_TEXT = r"redistribution\ and\ use\ in\ source\ and\ binary\ forms"
#: What tells licences apart, in texts reduced to lower-case words with single spaces.
_TERMS = re.compile(rf"""
    (?P<denied>\bnot\ (?:licen[cs]ed|released|covered|distributed|available|offered)\ under(?:\ \w+){{0,3}}) |
    (?P<lgpl>\b(?:lgpl|(?:lesser|library)\ (?:gpl|general\ public))) | (?P<agpl>\b(?:agpl|affero\ (?:gpl|general\ public)))
    | (?P<gpl>\b(?:gpl|general\ public\ licen[cs]e))
    | (?P<apache>\bapache\b) | (?P<mpl>\b(?:mpl\b|mozilla\ public)) | (?P<epl>\b(?:epl\b|eclipse\ public)) | (?P<boost>\bboost\ software\ licen[cs]e)
    | (?P<mit0>\b(?:licen[cs]ed?\ (?:under\ )?(?:the\ )?)?mit\ (?:no\ attribution|0\b)) | (?P<mit>\bmit\ licen[cs]e|\blicen[cs]ed?\ (?:under\ )?(?:the\ )?mit\b|\breleased\ under\ (?:the\ )?mit\b
        |\bpermission\ is\ hereby\ granted\ free\ of\ charge\ to\ any\ person\ obtaining)
    | (?P<bsd4>\b(?:bsd\ 4\ clause|(?:4|four)\ clause\ bsd|original\ bsd|{_BSD_TEXT}(?=.{{0,1500}}\ all\ advertising\ materials)))
    | (?P<bsd3>\b(?:bsd\ 3\ clause|(?:3|three)\ clause\ bsd|(?:new|modified|revised)\ bsd|{_BSD_TEXT}(?=.{{0,1500}}\ endorse\ or\ promote)))
    | (?P<bsd2>\b(?:bsd\ 2\ clause|(?:2|two)\ clause\ bsd|(?:simplified|freebsd)\ (?:bsd|licen[cs]e)|{_BSD_TEXT}))
    | (?P<bsd0>\b(?:0bsd|(?:0|zero)\ clause\ bsd|for\ any\ purpose\ with\ or\ without\ fee\ is\ hereby\ granted(?!\ provided)))
    | (?P<isc>\b(?:isc\ licen[cs]e|for\ any\ purpose\ with\ or\ without\ fee\ is\ hereby\ granted))
    | (?P<unlicense>\bfree\ and\ unencumbered\ software) | (?P<cc0>\bcc0\b)
    | \b(?:(?:cc|creative\ ?commons(?:\ org\ licenses)?)\ (?:by|attribution)|attribution)(?P<cc>(?:\ (?:nc|sa|nd|non\ ?commercial|share\ ?alike|no\ ?deriv\w*))*)\b
    """, re.VERBOSE)
_VERSION = re.compile(r"\b(?:version|v|licen[cs]es?|[al]?gpl|[em]pl|apache|cc0|by|nc|sa|nd|attribution|(?:share ?)?alike|(?:non ?)?commercial|no ?deriv\w*) ?v?"
                      r"(\d(?:\.\d+)*)(?![\w.])(\+|(?: only)?(?: of the licen[cs]e)?(?: or)?(?: at your option)?(?: any)? (?:later|newer)\b)?")
_UNVERSIONED = {"mit", "mit0", "bsd0", "bsd2", "bsd3", "bsd4", "isc", "unlicense"}
#: Words of which every term of a notice holds one, apart from those with "gpl".
_FAMILIES = {"general", "apache", "mpl", "mozilla", "epl", "eclipse", "boost", "license", "licence", "licensed", "licenced", "released", "permission",
             "bsd", "0bsd", "redistribution", "fee", "unencumbered", "cc0", "cc", "creative", "creativecommons", "attribution"}
_SPDX_NAME = r"(?:\([ \t]*)*\w+(?:[.:-]\w+)*\+?(?:[ \t]*\))*"
_spdx_tags = re.compile(rf"SPDX-License-Identifier:[ \t]*(?!NONE\b|NOASSERTION\b)({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+{_SPDX_NAME})*)").findall


def find_terms(text: str) -> list[tuple[int, int, set[str]]]:
    """Where a text of single-spaced lower-case words names a licence family, variant or version: start, end, terms."""
    found = []
    for m in _TERMS.finditer(text):
        variant = m["cc"] or ""
        found.append((*m.span(), {m.lastgroup, *(name for name, words in (("nc", "nc|commercial"), ("sa", "sa|alike"), ("nd", "nd|deriv")) if re.search(words, variant))}))
    if any(not terms <= _UNVERSIONED for *_, terms in found):
        found += [(*m.span(), {m[1].removesuffix(".0"), *(["later"] if m[2] else [])}) for m in _VERSION.finditer(text)]
    return found


def weigh(words: list[str], idf: dict[str, float], unseen: float) -> dict[str, float]:
    """Unit TF-IDF vector of some words."""
    vector = {w: n * idf.get(w, unseen) for w, n in Counter(words).items()}
    norm = math.sqrt(sum(v * v for v in vector.values()))
    return {w: v / norm for w, v in vector.items()} if norm else {}


class NoticeMatcher:
    """Finds the notice in a text that is nearest to a template."""

    def __init__(self, templates: list[tuple[str, str]], idf: dict[str, float], unseen: float, threshold: float):
        self.idf, self.unseen, self.threshold = idf, unseen, threshold
        self.templates = defaultdict(list)
        for name, text in templates:
            terms = frozenset().union(*(terms for *_, terms in find_terms(" ".join(_words(text.lower())))))
            self.templates[terms].append((name, weigh(_words(text.split("…")[0].lower()), idf, unseen)))

    def compare(self, words: list[str], terms: frozenset[str]) -> tuple[float, str] | None:
        if terms not in self.templates:
            return None
        vector = weigh(words, self.idf, self.unseen)
        score, name = max((sum(w * vector.get(t, 0.0) for t, w in template.items()), name) for name, template in self.templates[terms])
        return (min(round(score, 12), 1.0), name) if score >= self.threshold else None

    def best(self, text: str, whole: bool) -> tuple[float, str] | None:
        """Score and licence of the best notice, the first of equals; with ``whole``, the text as a whole is one too."""
        if tags := list(dict.fromkeys(_spdx_tags(text))):
            return 1.0, tags[0] if len(tags) == 1 else " AND ".join(f"({t})" if " or " in t.lower() else t for t in tags)
        lines = [words for words in map(_words, text.lower().split("\n")) if words]
        if frozenset() not in self.templates and all(map(_FAMILIES.isdisjoint, lines)) and "gpl" not in text.lower():
            return None
        starts, at = [], 0
        for words in lines:
            starts.append(at)
            at += sum(map(len, words)) + len(words)
        terms = [frozenset()] * len(lines)
        for start, end, found in find_terms(" ".join(map(" ".join, lines))):
            for i in range(bisect_right(starts, start) - 1, bisect_right(starts, end - 1)):
                terms[i] |= found
        best = None
        for first in range(len(lines)):
            words, named = [], frozenset()
            for i in range(first, min(first + LINES, len(lines))):
                words, named = words + lines[i], named | terms[i]
                found = self.compare(words, named)
                if found and (best is None or found[0] > best[0]):
                    best = found
            if best and best[0] == 1.0:
                return best
        found = self.compare([w for words in lines for w in words], frozenset().union(*terms)) if whole else None
        return found if found and (best is None or found[0] > best[0]) else best


def word_frequencies(files: DataFrame, words: set[str]) -> tuple[dict[str, int], int]:
    """In how many files each of ``words`` occurs, and the number of files. Only template words reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                counts.update(words.intersection(_words((text.as_py() or "").lower())))
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array([*counts, None], pa.string()), pa.array([*counts.values(), total], pa.int64())], ["word", "n"])
    rows = files.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts, counts.pop(None, 0)


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """One row per file: ``path, license, score, found_in, from_directory``.

    ``found_in`` is ``notice`` for a file's own notice (SPDX tags, else the best match; ties go to the first in the
    file), ``directory`` for an inherited licence with the directory it comes from, or null if there is none.
    A notice that leaves out the version of a licence with several versions does not count, nor does one that
    says a file is not under a licence. Notices of two usual licences give both, joined by ``OR`` or ``AND``.
    Of several licence files in a directory, the best match counts. Null and empty texts have no notice,
    null paths no directory. Repeated rows are each reported; other columns are ignored.
    """
    templates = templates or usual_notices()
    rows = files.select(F.col(path_col).alias("path"), text_or_empty(text_col).alias("text"), F.coalesce(F.col(path_col).rlike(LICENSE_FILE), F.lit(False)).alias("is_license"))
    counts, total = word_frequencies(rows, {w for _, t in templates for w in _words(t.lower())})
    unseen = math.log(1 + total) + 1
    matcher = NoticeMatcher(templates, {w: math.log((1 + total) / (1 + n)) + 1 for w, n in counts.items()}, unseen, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text.as_py(), is_license) or (None, None) for text, is_license in zip(batch.column(1), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([f[1] for f in found], pa.string()),
                                              pa.array([f[0] for f in found], pa.float64())], ["path", "is_license", "license", "score"])

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    scanned = settle(rows.mapInArrow(run, "path string, is_license boolean, license string, score double").withColumn("directory", directory))
    licensed = (scanned.where("is_license and license is not null").groupBy("directory")
                .agg(F.max(F.struct("score", "license")).alias("found")).select(F.col("directory").alias("ancestor"), "found"))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (scanned.where("license is null and directory is not null").select("directory").distinct()
               .withColumn("ancestor", F.explode(F.array_distinct(ancestors))).join(licensed, "ancestor")
               .groupBy("directory").agg(F.max_by(F.struct("ancestor", "found"), F.length("ancestor")).alias("near")))
    return scanned.join(nearest, "directory", "left").select(
        F.col("path").alias(path_col), F.coalesce("license", "near.found.license").alias("license"),
        F.coalesce("score", "near.found.score").alias("score"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").alias("found_in"),
        F.when(F.col("license").isNull(), F.col("near.ancestor")).alias("from_directory"))
