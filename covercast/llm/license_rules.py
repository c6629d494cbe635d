"""License detection rules.

Patterns are matched against lowercased words joined by single spaces, so "CC BY-NC 4.0" becomes "cc by nc 4 0".
A rule's keywords are words that appear in every match, rarest first. Rules are listed in descending priority.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A rule with no ``label`` only suppresses overlapping detections."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    confidence: float


def _build_rule_tier(
    priority: int, confidence: float, *rules: tuple[str | None, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*rule, priority, confidence) for rule in rules)


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE = "licen[sc]e"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_SPDX = "spdx license identifier"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

NEGATION_RULES = _build_rule_tier(
    70,
    0.0,
    (
        None,
        "under not",
        rf"not (?:licen[sc]ed|released|distributed|available) under (?:\S+ ){{1,5}}?{_LICENSE}",
    ),
    (None, "covered not", rf"not covered by (?:\S+ ){{1,5}}?{_LICENSE}"),
    (
        None,
        "longer under",
        rf"no longer (?:licen[sc]ed |available )?under (?:\S+ ){{1,5}}?{_LICENSE}",
    ),
    (None, "incompatible", rf"incompatible with (?:\S+ ){{1,5}}?{_LICENSE}"),
    (None, "compatible", rf"compatible with (?:\S+ ){{1,5}}?{_LICENSE}"),
)

TAG_RULES = _build_rule_tier(
    60,
    1.0,
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("apache-2.0", "spdx apache", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("lgpl-2.0", "spdx lgpl", f"{_SPDX} lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx lgpl", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("0bsd", "spdx 0bsd", f"{_SPDX} 0bsd"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", f"{_SPDX} bsd 4 clause"),
    ("isc", "spdx isc", f"{_SPDX} isc"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("mpl-2.0", "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("epl-1.0", "spdx epl", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx epl", f"{_SPDX} epl 2 0"),
    ("eupl-1.2", "spdx eupl", f"{_SPDX} eupl 1 2"),
    ("cddl", "spdx cddl", f"{_SPDX} cddl 1 [01]"),
    ("artistic-2.0", "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("unlicense", "spdx unlicense", f"{_SPDX} unlicense"),
    ("cc0-1.0", "spdx cc0", f"{_SPDX} cc0 1 0"),
    ("ofl-1.1", "spdx ofl", f"{_SPDX} ofl 1 1"),
    ("busl-1.1", "spdx busl", f"{_SPDX} busl 1 1"),
    ("proprietary", "spdx unlicensed", f"{_SPDX} unlicensed"),
)

LICENSE_TEXT_RULES = _build_rule_tier(
    50,
    0.95,
    (
        "mit",
        "hereby charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "apache-2.0",
        "reproduction conditions",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf contributor",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "appendix apache",
        "appendix how to apply the apache license to your work",
    ),
    (
        "apache-1.1",
        "apache developed",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions retain",
        "redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "bsd-3-clause",
        "neither endorse",
        r"neither the names? of (?:\S+ ){1,16}?may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "mentioning advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "fee hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "fee documentation",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "plainly altered",
        "altered source versions must be plainly marked as such",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer worth",
        "you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    ("blessing", "blessing legal", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty medium",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited foundation",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "gpl-2.0",
        "licenses freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft gnu",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3.0",
        "affero copyleft",
        "the gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3.0",
        "lesser incorporates",
        "this version of the gnu lesser general public license incorporates the terms",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "classpath-exception",
        "linking statically",
        "linking this library statically or dynamically with other modules",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("cddl", "cddl header", "when distributing covered code include this cddl header"),
    (
        "ofl-1.1",
        "font hereby",
        "is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "artistic",
        "perl terms",
        "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
    ),
    (
        "openssl",
        "openssl toolkit",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "php",
        "php freely",
        "this product includes php (?:software )?freely available from",
    ),
    (
        "ijg",
        "jpeg independent",
        "based in part on the work of the independent jpeg group",
    ),
    (
        "cc0-1.0",
        "waived copyright",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
)

URL_RULES = _build_rule_tier(
    40,
    0.9,
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("mit", "opensource mit", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit org", "mit license org"),
    ("isc", "opensource isc", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("gpl-2.0", "gnu gpl org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu gpl org", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu gpl org", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "lgpl org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl org", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "agpl org", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "fdl org", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "epl org", "eclipse org legal epl v10"),
    ("epl-2.0", "epl org", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("ofl-1.1", "ofl sil", "scripts sil org ofl"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
    ("lppl", "lppl org", "latex project org lppl"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons sa", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons nd", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons nc", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons nc",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0-1.0", "publicdomain zero", "creativecommons org publicdomain zero"),
    ("public-domain", "publicdomain mark", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons pddl", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

VERSIONED_NAME_RULES = _build_rule_tier(
    30,
    0.85,
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "lgpl-3.0",
        "lesser general",
        f"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser general",
        f"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_FSF}{_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.0",
        "general public",
        f"(?:gnu )?(?:library|lesser) general public {_LICENSE} {_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "gpl-3.0",
        "general public",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-1.0",
        "general public",
        f"(?:gnu )?general public {_LICENSE} {_FSF}version 1(?: 0)?",
    ),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gnu version", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gnu version", f"version 2 of the gnu general public {_LICENSE}"),
    (
        "gfdl-1.3",
        "gnu documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "gnu documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "eupl-1.2",
        "european union",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2",
    ),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software open",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mit-0", "mit attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("0bsd", "bsd zero", "(?:zero clause bsd|bsd zero clause)"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd clause",
        f"(?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd original", f"original bsd {_LICENSE}"),
    ("cc-by", "cc by", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc-sa", "cc nc sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc nc nd", "cc by nc nd"),
    ("cc-by", "commons attribution", _CC),
    ("cc-by-sa", "commons attribution", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons attribution", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung kommerziell",
        "creative commons namensnennung nicht kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung keine",
        "creative commons namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "partage commons", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale commons", f"{_CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by-nd", "commons modification", f"{_CC} pas de modification"),
    ("cc-by", "commons creative", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons creative",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons creative",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
)

# Scans report every occurrence of these three phrases, regardless of overlapping matches.
BASE_PHRASE_RULES = _build_rule_tier(
    20,
    0.7,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "license general public", "general public license"),
)

NAME_RULES = _build_rule_tier(
    20,
    0.7,
    ("mit", "mit", "mit (?:licence|licen[sc]ed|lizenz)"),
    ("mit", "mit", "(?:sous licence|licencia|licen[sc]ed under) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("apache", "apache", "apache (?:licence|software license|lizenz)"),
    ("gpl", "gnu gpl", "gnu gpl"),
    ("gpl", "licence general", "general public licence"),
    ("gpl", "gpl", f"(?:gpl {_LICENSE}d?|under the gpl)"),
    ("gpl", "générale gnu", "licence publique générale gnu"),
    ("gpl", "pública gnu", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general public", f"(?:lesser|library) general public {_LICENSE}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    ("gfdl", "gnu documentation", f"gnu free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    ("cpal", "attribution common", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    (
        "cddl",
        "distribution development",
        f"common development and distribution {_LICENSE}",
    ),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple source", f"apple public source {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("upl", "permissive universal", f"universal permissive {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak model", f"blue oak model {_LICENSE}"),
    ("nasa", "nasa agreement", "nasa open source agreement"),
    ("ofl-1.1", "font open", f"(?:sil )?open font {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware beer", f"beer ware {_LICENSE}"),
    ("odbl", "database open", f"open database {_LICENSE}"),
    ("odc-by", "commons data", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication domain", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla", "community agreement", f"community data {_LICENSE} agreement"),
    ("ogl-uk", "government licence", "open government licence"),
    ("etalab", "ouverte licence", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("sspl", "server side", f"server side public {_LICENSE}"),
    ("busl-1.1", "business source", f"business source {_LICENSE}"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    ("commons-clause", "commons clause", "commons clause"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|small business|strict|perimeter)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "creativeml", "creativeml open ?rail"),
    (
        "cc",
        "commons creative",
        f"(?:creative commons {_LICENSE}|licen(?:ce|cia) creative commons)",
    ),
)

NOTICE_RULES = _build_rule_tier(
    10,
    0.5,
    ("all-rights-reserved", "reserved rights", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados derechos",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("all-rights-reserved", "reservados direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,9}?prohibited",
    ),
    (
        "proprietary",
        "reproduced part",
        r"no part of this (?:\S+ ){1,3}?may be reproduced",
    ),
    (
        "proprietary",
        "rewritten redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement user", f"end user {_LICENSE} agreement"),
    ("non-commercial", "only use", f"for (?:personal (?:and )?)?{_NC} use only"),
    (
        "research-only",
        "research only",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    (
        "no-training",
        "used not",
        r"(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    ("no-training", "mining reserved", "text and data mining rights (?:are )?reserved"),
    (
        "public-domain",
        "domain public",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain this",
        "this (?:work|file|software|code|text|image) is in the public domain",
    ),
)

RULES = (
    *NEGATION_RULES,
    *TAG_RULES,
    *LICENSE_TEXT_RULES,
    *URL_RULES,
    *VERSIONED_NAME_RULES,
    *BASE_PHRASE_RULES,
    *NAME_RULES,
    *NOTICE_RULES,
)
