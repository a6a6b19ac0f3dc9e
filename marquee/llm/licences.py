"""Find licences by their sentences.

Known licence sentences are looked up in the text, whatever stands between their
words: blanks, line ends, comment marks or punctuation.  Parts that differ from
one use to the next, such as the holder's name, are open.  Each sentence gets its
identifier, and the order in which a text holds them is matched against the
licences' rules.  A rule with more sentences is tried first, so a licence that
contains another's sentences is not taken for it.

An SPDX line names its licences itself, so any of them is found.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import quoted

#: What leads from a notice to the name of a licence.
LEAD = (r"(?:under|subject to|conditions of this|licen[sc]e(?: is)?(?: osi approved)?)(?: either of)?(?: the| a| an)?"
        r"(?: (?:terms|conditions)(?: and conditions)? of(?: either)?(?: the| a| an)?)?")
LATER = r"(?:\+| (?:or|and) (?:WORD ){0,4}?(?:later|newer|higher|above|greater))"
GNU = {"AGPL": (r"(?:(?:gnu )?affero (?:general public licen[sc]e|gpl)|(?:gnu )?agpl)", ["3.0", "1.0"]),
       "LGPL": (r"(?:(?:gnu )?(?:lesser|library) (?:general public licen[sc]e|gpl)|(?:gnu )?lgpl)", ["2.1", "3.0", "2.0"]),
       "GPL": (r"(?:(?:gnu )?general public licen[sc]e|(?:gnu )?gpl)", ["3.0", "2.0", "1.0"]),
       "GFDL": (r"(?:(?:gnu )?free documentation licen[sc]e|(?:gnu )?g?fdl)", ["1.3", "1.2", "1.1"])}
CREATIVE_COMMONS = {
    "BY-NC-SA": "non ?commercial share ?alike", "BY-NC-ND": "non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "BY-NC": "non ?commercial", "BY-SA": "share ?alike", "BY-ND": "no ?deriv(?:ative)?s?(?: works)?", "BY": ""}
#: Licences that one sentence states: a notice, a title or a grant.
NOTICES = {
    "MIT": [LEAD + r" (?:mit|expat)(?: x11| expat)? licen[sc]e", r"licen[sc]ed?(?: is| under)?(?: the)? mit", r"mit licen[sc]e (?:WORD ){0,16}?at your option"],
    "Apache-2.0": [LEAD + r" (?:apache(?: software)?(?: licen[sc]e)?|asl)(?: version| v)? ?(?:v)?2(?: 0)?",
                   r"apache licen[sc]e version 2 0 january 2004"],
    "BSD-3-Clause": [LEAD + r" (?:(?:bsd )?(?:3|three) clause(?: bsd)?|(?:new|modified|revised) bsd|bsd (?:3|three) clause)(?: licen[sc]e)?"],
    "BSD-2-Clause": [LEAD + r" (?:(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd (?:2|two) clause)(?: licen[sc]e)?"],
    "ISC": [LEAD + r" isc licen[sc]e", r"licen[sc]ed?(?: is| under)?(?: the)? isc",
            r"permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose with or "
            r"without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": [r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
             r"granted(?! provided)"],
    "MPL-2.0": [LEAD + r" (?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v)? ?(?:v)?2(?: 0)?",
                r"mozilla public licen[sc]e version 2 0 1 definitions"],
    "MPL-1.1": [LEAD + r" (?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v)? ?(?:v)?1 1",
                r"mozilla public licen[sc]e version 1 1 1 definitions"],
    "EPL-2.0": [LEAD + r" (?:eclipse public licen[sc]e|epl)(?: version| v)? ?(?:v)?2(?: 0)?", r"eclipse public licen[sc]e v 2 0 the accompanying"],
    "EPL-1.0": [LEAD + r" (?:eclipse public licen[sc]e|epl)(?: version| v)? ?(?:v)?1(?: 0)?", r"eclipse public licen[sc]e v 1 0 the accompanying"],
    "BSL-1.0": [LEAD + r" boost software licen[sc]e", r"permission is hereby granted free of charge to any person or organization "
                r"obtaining a copy of the software and accompanying documentation covered by this licen[sc]e"],
    "Zlib": [LEAD + r" zlib(?: licen[sc]e)?", r"permission is granted to anyone to use this software for any purpose including "
             r"commercial applications and to alter it and redistribute it freely"],
    "Artistic-2.0": [LEAD + r" artistic licen[sc]e(?: version| v)? ?2(?: 0)?", r"the artistic licen[sc]e 2 0 copyright"],
    "Unlicense": [LEAD + r" unlicen[sc]e", r"this is free and unencumbered software released into the public domain"],
    "CC0-1.0": [LEAD + r" (?:creative commons (?:cc0|zero)|cc0|cc zero)(?: 1 0)?(?: universal)?", r"creative commons legal code cc0 1 0 universal",
                r"creativecommons org publicdomain zero 1 0", r"has waived all copyright and related or neighboring rights"],
}
#: Sentences of licences that take several, and sentences that only look like notices.
SENTENCES = {
    r"one line to give the (?:program|library) s name (?:WORD ){20,90}?any later version": "gnu-sample",
    r"copyright c year your name (?:WORD ){10,40}?any later version": "gnu-sample",
    "under cc by sa on the same site": "gnu-combination",
    r"with a work licensed under version 3 of the gnu (?:affero )?general public license": "gnu-combination",
    "under the gnu gpl with none of the additional permissions": "gnu-exception",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-permission",
    r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software": "mit-condition",
    "to whom the software is furnished to do so the software is provided as is": "mit-0-end",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-permission",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    r"(?:redistributions?) of source code must retain the copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    r"(?:redistributions?) in binary form must reproduce the copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment": "bsd-advertising",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    r"(?:the )?names? (?:of )?(?:WORD ){1,40}?(?:may|must) (?:not )?be used to endorse or promote products derived from this software without (?:specific )?prior written permission": "bsd-endorsement",
    "all rights reserved": "reserved",
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices of each version, alone or with later ones, and the licences' titles."""
    for family, (name, versions) in GNU.items():
        for version in versions:
            number = version[0] + "(?: 0)?" if version.endswith(".0") else version.replace(".", " ")
            stated = [rf"{LEAD} {name}(?: a?l?gpl)?(?: as published by the free software foundation(?: inc)?)?(?: either)?"
                      rf" ?(?:version |v ?)?{number}(?: of the licen[sc]e)?",
                      rf"{LEAD}(?: either)? (?:version |v ?){number} of the {name}"]
            yield from [(s + LATER, f"{family}-{version}-or-later") for s in stated]
            title = rf"{name} version {number} (?:WORD ){{2,3}}copyright"
            yield from [(s, f"{family}-{version}-only") for s in [*stated, title]]
    yield from [(rf"{LEAD} {name}", family) for family, (name, _) in GNU.items()]


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for version in ["4.0", "3.0", "2.5", "2.0", "1.0", ""]:
        number = version.replace(".", " ")
        for kind, words in CREATIVE_COMMONS.items():
            code, full = kind.lower().replace("-", " "), f"attribution {words}".strip()
            ending = rf"(?: licen[sc]e)?(?: version| v)? {number}" if version else ""
            licence = f"CC-{kind}-{version}".strip("-")
            yield rf"{LEAD} (?:creative commons|cc) (?:{full}|{code}){ending}", licence
            yield rf"creativecommons org licen[sc]es {code} {number}".strip(), licence


#: Patterns of sentences and their identifiers; of two that match, the first counts.
KNOWN = SENTENCES | {p: "notice:" + name for name, patterns in NOTICES.items() for p in patterns} | {
    p: "notice:" + name for p, name in [*_gnu_notices(), *_creative_commons_notices()]}
#: Licences and the sentences that state them, in order; others may stand between.
#: The rights that a BSD licence reserves belong to it.
BSD = ["bsd-permission", "bsd-source", "bsd-binary"]
RULES = [
    *[(name, start + steps) for name, steps in [("BSD-4-Clause", [*BSD, "bsd-advertising", "bsd-endorsement"]),
                                                ("BSD-3-Clause", [*BSD, "bsd-endorsement"]), ("BSD-2-Clause", BSD)]
      for start in (["reserved"], [])],
    ("MIT", ["mit-permission", "mit-condition"]),
    ("MIT-0", ["mit-permission", "mit-0-end"]),
    ("All rights reserved", ["reserved"]),
]
#: An SPDX line up to the end of its expression.
SPDX_NAME = r"[( ]*[a-z0-9]++(?:[.:-]++[a-z0-9]++)*+\+?[) ]*"
SPDX = rf"spdx-license-identifier:[ \t]*{SPDX_NAME}(?:(?-i:AND|OR|WITH) {SPDX_NAME})*"
MARKERS = (r"(?i)licen[sc]e|copyright|rights reserved|redistribut|permission|public ?domain|creative ?commons|"
           r"gpl|\b(?:apache|bsd|mozilla|mpl|epl|asl|g?fdl|cc0|cc.by|cc.zero)\b")


def spelled(pattern: str) -> str:
    """``pattern`` for texts as they are written: anything but letters and digits
    can stand where it has a blank."""
    return pattern.replace("WORD", "[a-z0-9]++").replace(" ", "(?:[^a-z0-9]++)")


def sentence_ids(text: Column) -> Column:
    """The identifiers of the licence sentences in ``text``, in order.  Texts
    without any word that licences use are not searched."""
    every = rf"(?i)(?<![a-z0-9])(?:{SPDX}|(?:{'|'.join(map(spelled, KNOWN))})(?![a-z0-9]))"

    def identify(sentence: Column) -> Column:
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for pattern, name in KNOWN.items():
            cases = cases.when(sentence.rlike(rf"(?i)^(?:{spelled(pattern)})$"), name)
        return F.when(sentence.rlike("(?i)^spdx-"), spdx_ids(sentence)).otherwise(F.array(cases))

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(every), F.lit(0)), identify))
    return F.when(text.rlike(MARKERS), found).otherwise(F.array().cast("array<string>"))


def spdx_ids(line: Column) -> Column:
    """The licences that an SPDX line names, without exceptions to them.  Older
    names of GNU licences are brought up to date."""
    bare = F.regexp_replace(F.regexp_replace(line, r"(?i)^spdx-license-identifier:|[()]", " "), r" WITH +\S+", " ")
    names = F.filter(F.split(F.btrim(bare), r"\s+"), lambda n: ~n.isin("AND", "OR", ""))
    known = {name.removeprefix("notice:").lower(): name for name in KNOWN.values() if name.startswith("notice:")}
    known |= {name.lower(): "notice:" + name for name, _ in RULES if " " not in name}
    usual = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def current(name: Column) -> Column:
        new = F.regexp_replace(F.regexp_replace(name, r"(?i)^(a?l?gpl-\d\.\d)\+$", "$1-or-later"),
                               r"(?i)^(a?l?gpl-\d\.\d)$", "$1-only")
        return F.coalesce(F.element_at(usual, F.lower(new)), F.concat(F.lit("notice:"), new))

    return F.transform(names, current)


def licences_of(ids: Column) -> Column:
    """The licences whose rules match the identifiers, then those of single
    notices, each once.  A notice without a version counts where none has one.

    A matched rule takes its sentences away, so shorter rules do not match them
    again; all mentions of a sentence count as one.
    """
    versioned = lambda i: F.exists(ids, lambda other: F.regexp_replace(other, r"-\d.*", "") == F.when(other != i, i))
    notices = F.transform(F.filter(ids, lambda i: i.startswith("notice:") & ~F.coalesce(versioned(i), F.lit(False))),
                          lambda i: F.substring(i, len("notice:") + 1, 1000))
    state = F.struct((F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))).alias("text"),
                     F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.lit("(?s) " + " .* ".join(steps) + " ").alias("pattern"),
                               F.lit(" (?:" + "|".join(steps) + ") ").alias("parts"))
                      for name, steps in RULES])
    return F.aggregate(
        rules, state,
        lambda a, r: F.when(F.rlike(a.text, r["pattern"]), F.struct(
            F.regexp_replace(a.text, r["parts"], "").alias("text"),
            F.array_union(a.found, F.array(r["name"])).alias("found"))).otherwise(a),
        lambda a: F.array_union(a.found, notices))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``sentence_ids`` (known licence
    sentences in the order of the text) and ``licences`` (what they state).

    Both are empty for null and empty texts and for texts without licence
    sentences.  Repeated rows get the same result.
    """
    ids = docs.select(quoted("doc_id").alias("doc_id"),
                      sentence_ids(F.coalesce(quoted("text"), F.lit(""))).alias("sentence_ids"))
    none = F.array().cast("array<string>")
    return ids.withColumn("licences", F.when(F.size("sentence_ids") > 0, licences_of(F.col("sentence_ids")))
                          .otherwise(none))
