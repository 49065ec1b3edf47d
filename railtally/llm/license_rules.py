"""Detection rules for licenses and rights-reserved notices.

Patterns are matched against normalized text (lowercase words joined by single spaces), so
`CC BY-SA 4.0` becomes `cc by sa 4 0`. Matches start and end on word boundaries.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. Every match of `pattern` must contain one of the space-separated `keywords`.

    `priority` is a confidence score from 0 to 100, also used to resolve overlapping matches.
    """

    label: str
    keywords: str
    pattern: str
    priority: int


def _build_rule_tier(
    priority: int, *signatures: tuple[str, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*signature, priority) for signature in signatures)


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |v ?)?"
_ATTACHED_VERSION = f"(?:v?| {_VERSION})"
_GPL = f"general public {_LICENSE}"
_FSF_CLAUSE = "(?:as published by the free software foundation )?(?:either )?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_SPDX = "spdx license identifier"
_OSI = "opensource org licenses?"
_WORD_GAP = r"(?:\S+ ){0,12}?"

# Generic mentions of the three most common kinds of terms. Nearly every other rule is more specific.
BASE_RULES = _build_rule_tier(
    50,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _build_rule_tier(
    100,
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

# Excerpts from license texts.
_LICENSE_TEXT_RULES = _build_rule_tier(
    95,
    ("agpl-3.0", "remote", f"remote network interaction use with the gnu {_GPL}"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {_WORD_GAP}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    ("gpl-3.0", "copyleft", f"gnu {_GPL} is a free copyleft license for software"),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# License URLs.
_URL_RULES = _build_rule_tier(
    90,
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{_OSI} apache 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "mit", f"{_OSI} mit|mit license org"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Full license names.
_NAME_RULES = _build_rule_tier(
    80,
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    (
        "artistic-2.0",
        "artistic",
        f"(?:perl |under the )?artistic {_LICENSE} {_VERSION}2 0",
    ),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "bsd", f"(?:simplified|(?:2|two) clause) bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|revised|modified|(?:3|three) clause) bsd(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|(?:4|four) clause) bsd {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cc-by", "commons", _CC),
    ("cc-by", "namensnennung", "creative commons (?:lizenz )?namensnennung"),
    ("cc-by", "paternité", "creative commons paternité"),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    (
        "cc-by-nc",
        "namensnennung",
        "creative commons (?:lizenz )?namensnennung nicht ?kommerziell",
    ),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]+utilisation commerciale"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "sharing", f"community data {_LICENSE} agreement sharing"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc] )?(?:free software )?{_LICENSE}|licence cecill",
    ),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2 0"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte (?:open licence|etalab|version [12])"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|public {_LICENSE})"),
    ("gpl", "générale", "licence publique générale gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("gpl-1.0", "general", f"(?:gnu )?{_GPL} {_FSF_CLAUSE}{_VERSION}1"),
    ("gpl-2.0", "general", f"(?:gnu )?{_GPL} {_FSF_CLAUSE}{_VERSION}2"),
    ("gpl-2.0", "general", f"version 2 of the gnu {_GPL}"),
    ("gpl-3.0", "general", f"(?:gnu )?{_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("gpl-3.0", "general", f"version 3 of the gnu {_GPL}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "lesser library", f"(?:lesser|library) (?:gnu )?(?:{_GPL}|gpl)"),
    ("lgpl-2.0", "library", f"library {_GPL} {_FSF_CLAUSE}{_VERSION}2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF_CLAUSE}{_VERSION}2(?: 1)?"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    ("mit", "mit", "licen(?:se|ce|cia) mit"),
    ("mit", "expat x11", f"(?:expat|x11) {_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2 0"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    (
        "openrail",
        "rail openrail",
        f"(?:creativeml|bigscience) open ?rail|open ?rail (?:m )?{_LICENSE}",
    ),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|small business|shield|strict|perimeter)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wxwindows", "wxwindows", f"wxwindows library {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Abbreviations. Ambiguous ones require a version number.
_ABBREVIATION_RULES = _build_rule_tier(
    70,
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl{_ATTACHED_VERSION}3"),
    ("apache-2.0", "apache", "(?:under|license) (?:the )?apache 2 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc0", "cc0", f"cc0 (?:1 0|{_LICENSE})|under cc0"),
    ("cddl", "cddl", f"cddl {_VERSION}1 [01]"),
    ("epl-1.0", "epl", f"epl {_VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    ("eupl", "eupl", f"eupl {_VERSION}1 [0-2]"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("gpl", "gpl", "(?:gnu|under the) gpl"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu |under the )?gpl{_ATTACHED_VERSION}2"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu |under the )?gpl{_ATTACHED_VERSION}3"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl{_ATTACHED_VERSION}2 1"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl{_ATTACHED_VERSION}3"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    ("odbl", "odbl", "odbl"),
    ("ofl", "ofl", "sil ofl|ofl 1 1"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

# Statements that waive or reserve rights without naming a license.
_STATEMENT_RULES = _build_rule_tier(
    60,
    (
        "no-derivatives",
        "derivative",
        "no derivative works (?:are )?(?:allowed|permitted)",
    ),
    (
        "no-text-mining",
        "mining",
        "text and data mining (?:is |are )?(?:prohibited|not permitted|reserved)",
    ),
    (
        "no-text-mining",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|text) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("reserved", "reproduced", f"no part of this {_WORD_GAP}may be reproduced"),
    (
        "reserved",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction) {_WORD_GAP}is (?:strictly )?prohibited",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# Weak signals that terms apply, without identifying a specific license.
_HINT_RULES = _build_rule_tier(
    30,
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    (
        "unknown",
        "under",
        f"(?:{_LICENSE}d|released|distributed) under {_WORD_GAP}{_LICENSE}",
    ),
)

RULES = (
    BASE_RULES
    + _SPDX_TAG_RULES
    + _LICENSE_TEXT_RULES
    + _URL_RULES
    + _NAME_RULES
    + _ABBREVIATION_RULES
    + _STATEMENT_RULES
    + _HINT_RULES
)
