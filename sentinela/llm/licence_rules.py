"""Signatures of licences, as regular expressions over lower-case words.

Texts are compared as words with one space between them, so ``2.0`` reads
``2 0`` and ``BY-NC`` reads ``by nc``. The order of the rules is their priority.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str  # a word that every match holds
    pattern: str
    level: int  # 1: terms or a grant, 2: a licence's name, 3: a passing remark
    certainty: float  # that the text is under this licence


# label | keyword | name | versions. The keyword license stands for both spellings.
NAMES = """
agpl | affero | (?:gnu )?affero general public licen[cs]e | 3.0 1.0
lgpl | license | (?:gnu )?lesser general public licen[cs]e | 3.0 2.1
lgpl | license | (?:gnu )?library general public licen[cs]e | 2.0
gpl | license | (?:gnu )?general public licen[cs]e | 3.0 2.0 1.0
agpl | agpl | (?:gnu )?agpl | 3.0
lgpl | lgpl | (?:gnu )?lgpl | 3.0 2.1
gpl | gpl | (?:gnu )?gpl | 3.0 2.0
agpl | agplv3 | agplv3 |
lgpl | lgplv3 | lgplv3 |
gpl | gplv3 | gplv3 |
gpl | gplv2 | gplv2 |
gfdl | license | (?:gnu )?free documentation licen[cs]e | 1.3 1.2 1.1
apache | apache | apache (?:software )?licen[cs]e | 2.0 1.1 1.0
mit | license | (?:mit|mit x11) licen[cs]e |
mit | expat | expat licen[cs]e |
mit-0 | attribution | mit no attribution |
x11 | x11 | x11 licen[cs]e |
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)? |
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)? |
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)? |
0bsd | bsd | (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)? |
bsd | bsd | bsd(?: style)? licen[cs]e |
isc | isc | isc licen[cs]e |
mpl | mozilla | mozilla public licen[cs]e | 2.0 1.1 1.0
mpl | mpl | mpl | 2.0 1.1
epl | eclipse | eclipse public licen[cs]e | 2.0 1.0
edl | eclipse | eclipse distribution licen[cs]e | 1.0
cpl | license | common public licen[cs]e | 1.0
cddl | license | common development and distribution licen[cs]e | 1.1 1.0
cddl | cddl | cddl | 1.1 1.0
eupl | license | european union public licen[cs]e | 1.2 1.1
eupl | eupl | eupl | 1.2 1.1
artistic | artistic | artistic licen[cs]e | 2.0 1.0
bsl | boost | boost software licen[cs]e | 1.0
busl | license | business source licen[cs]e | 1.1
sspl | license | server side public licen[cs]e | 1.0
elastic | license | elastic licen[cs]e | 2.0
zlib | zlib | (?:zlib|zlib libpng) licen[cs]e |
libpng | libpng | libpng licen[cs]e | 2.0
openssl | openssl | openssl licen[cs]e |
php | license | php licen[cs]e | 3.01 3.0
psf | license | python (?:software foundation )?licen[cs]e | 2.0
ruby | license | ruby licen[cs]e |
postgresql | postgresql | postgresql licen[cs]e |
unlicense | unlicense | (?:the )?unlicense |
wtfpl | wtfpl | wtfpl | 2.0
ncsa | ncsa | (?:university of illinois )?ncsa (?:open source )?licen[cs]e |
afl | license | academic free licen[cs]e | 3.0 2.1
osl | osl | osl | 3.0
osl | license | open software licen[cs]e | 3.0
ms-pl | license | microsoft public licen[cs]e |
ms-rl | license | microsoft reciprocal licen[cs]e |
apsl | license | apple public source licen[cs]e | 2.0
ibm-pl | license | ibm public licen[cs]e | 1.0
qpl | license | q public licen[cs]e | 1.0
sleepycat | sleepycat | sleepycat licen[cs]e |
vim | license | vim licen[cs]e |
w3c | w3c | w3c (?:software (?:notice and )?)?licen[cs]e |
ofl | sil | sil open font licen[cs]e | 1.1 1.0
ofl | ofl | ofl | 1.1
latex | license | latex project public licen[cs]e | 1.3c 1.3a
cecill | cecill | cecill(?: free software)?(?: licen[cs]e)? | 2.1 2.0
mulan | mulan | mulan (?:permissive software|psl) licen[cs]e | 2.0 1.0
upl | license | universal permissive licen[cs]e | 1.0
blueoak | license | blue oak model licen[cs]e | 1.0.0
beerware | beerware | beerware(?: licen[cs]e)? |
odbl | license | open database licen[cs]e | 1.0
odbl | odbl | odbl | 1.0
odc-by | license | open data commons attribution licen[cs]e | 1.0
pddl | license | public domain dedication and licen[cs]e | 1.0
cdla-permissive | cdla | cdla permissive | 2.0 1.0
cdla-sharing | cdla | cdla sharing | 1.0
ogl | license | open government licen[cs]e | 3.0 2.0 1.0
etalab | etalab | (?:licence ouverte etalab|etalab open licen[cs]e) | 2.0
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)? |
llama | license | llama(?: 2| 3)?(?: community)? licen[cs]e |
cc0 | cc0 | cc0 | 1.0
cc0 | zero | (?:creative commons|cc) zero | 1.0
"""

# Parts of the Creative Commons licences: label, initials, words.
COMMONS = [
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:atives|s|ative works)"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:atives|s|ative works)"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by", "by", "attribution"),
]
COMMONS_VERSIONS = "4.0 3.0 2.5 2.0 1.0"

# label | keyword | sentence from the licence's own text
TERMS = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | compliance | you may not use this (?:file|work) except in compliance with the licen[cs]e
apache-2.0 | applicable | unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e
agpl | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gfdl | granted | permission is granted to copy distribute and or modify this document
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public licen[cs]e
epl | accompanying | this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e
bsl-1.0 | boost | distributed under the boost software licen[cs]e
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public licen[cs]e
ofl | sil | this font software is licen[cs]ed under the sil open font licen[cs]e
cc0 | waived | (?:has|have) waived all copyright and related or neighbou?ring rights
beerware | beer | you can buy me a beer in return
public-domain | domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: or distribution)? (?:of this \\S+ )?(?:is )?(?:strictly )?prohibited
no-redistribution | redistributed | (?:may|must) not be (?:copied|reproduced|published|broadcast|rewritten)(?: \\S+){0,4} redistributed
"""

GRANT = r"(?:licen[cs]ed|released|distributed|published|available|provided|covered|redistributed|used) (?:under|by|subject to) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"


def _cells(table: str) -> list[list[str]]:
    """Columns end at bars between spaces; patterns may hold other bars."""
    return [[cell.strip() for cell in f"{line} ".split(" | ")] for line in table.strip().splitlines()]


def _version(number: str) -> str:
    """``3.0`` is written 3, v3, 3.0 or version 3.0."""
    whole, *rest = number.split(".")
    return "(?: version| ver| v)? v?" + whole + ("(?: 0)?" if rest == ["0"] else "".join(f" {r}" for r in rest))


def _forms(label: str, keyword: str, name: str, versions: list[str]) -> list[Rule]:
    """A licence granted or only named, with each version and without."""
    if keyword == "license" and "licen[cs]e" in name:
        return [rule for way in ("license", "licence") for rule in _forms(label, way, name.replace("licen[cs]e", way), versions)]
    out = []
    for number in versions:
        exact = f"{name}(?: licen[cs]e)?{_version(number)}(?: international| unported| or later| only)?"
        out += [Rule(f"{label}-{number}", keyword, GRANT + exact, 1, 1.0), Rule(f"{label}-{number}", keyword, exact, 2, 0.9)]
    return [*out, Rule(label, keyword, GRANT + name, 1, 0.95), Rule(label, keyword, name, 2, 0.7)]


def signature_rules() -> list[Rule]:
    """All rules, the ones that say most first."""
    rules = [Rule(label, keyword, pattern, 1, 1.0) for label, keyword, pattern in _cells(TERMS)]
    for label, initials, words in COMMONS:
        versions = COMMONS_VERSIONS.split()
        rules += _forms(f"cc-{label}", "cc", f"cc {initials}", versions)
        rules += _forms(f"cc-{label}", "creative", f"creative commons {words}", versions)
    for label, keyword, name, versions in _cells(NAMES):
        rules += _forms(label, keyword, name, versions.split())
    rules += [
        Rule("copyright", "copyright", r"copyright (?:c |\u00a9 )?(?:19|20)\d\d", 3, 0.5),
        Rule("copyright", "copyrighted", r"copyrighted (?:material|work|by)", 3, 0.5),
    ]
    return sorted(rules, key=lambda rule: rule.level)
