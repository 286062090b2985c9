"""Signature rules for detecting licences and rights statements.

Each pattern is a Java regular expression matched against whole words of normalized text: lower
case, no ASCII punctuation, and single spaces between words. For example, "Apache-2.0" becomes
``apache 2 0``. Every match contains the rule's keyword, so texts without that word are skipped.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule. When matches overlap, the higher ``priority`` takes precedence."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_GPL = f"(?:gnu )?general public {_LICENSE}{_BY_FSF}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}{_BY_FSF}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}{_BY_FSF}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_CC = "creative commons attribution"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Each entry below is a (label, keyword, pattern) tuple.

# Phrases from the licence texts themselves.
_LICENSE_TEXT_SIGNATURES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial",
    ),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose (?:and )?without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:\\S+ ){1,15}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license",
    ),
    (
        "agpl-3.0",
        "affero",
        "the gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3.0",
        "lesser",
        "this version of the gnu lesser general public license incorporates",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
]

# Licence names that specify a version or variant.
_VERSION_SIGNATURES = [
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", "(?:identifier|license|under) apache 2 0"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-1.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0", "general", f"version 2 of the {_GPL}"),
    ("gpl-3.0", "general", f"version 3 of the {_GPL}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2{_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3{_OR_LATER}"),
    ("lgpl-2.0", "general", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "general", f"{_LGPL} {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "general", f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.0-or-later", "general", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1-or-later", "general", f"{_LGPL} {_VERSION_PREFIX}2 1{_OR_LATER}"),
    ("lgpl-3.0-or-later", "general", f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.0", "lgpl", f"lgpl {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}2 1{_OR_LATER}"),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl-1.0", "affero", f"{_AGPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0-or-later", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.1", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl (?:{_VERSION_PREFIX}1 0|v10)"),
    ("epl-2.0", "epl", f"epl (?:{_VERSION_PREFIX}2 0|v20)"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd 4 clause|(?:4|four) clause bsd"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("0bsd", "0bsd", "0bsd"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", "license", "(?:license|identifier) mit 0|mit 0 license"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-2.1", "software", f"open software {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ("lppl-1.3", "lppl", f"lppl {_VERSION_PREFIX}1 3[a-c]?"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cern-ohl-p-2.0", "ohl", "cern ohl p"),
    ("cern-ohl-s-2.0", "ohl", "cern ohl s"),
    ("cern-ohl-w-2.0", "ohl", "cern ohl w"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-by", "cc", f"cc by{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by", "atribución", "creative commons atribución"),
    ("cc-by", "paternité", "creative commons paternité"),
]

# Names of licences and licence families.
_NAME_SIGNATURES = [
    ("mit", "license", "mit license|license (?:identifier )?mit"),
    ("mit", "licence", "mit licence|licence mit"),
    ("mit", "licensed", "mit licensed|licensed under mit"),
    ("mit", "lizenz", "der mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "générale", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
    (
        "lgpl",
        "general",
        f"(?:gnu )?(?:lesser|library) (?:gnu )?general public {_LICENSE}",
    ),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gnu )?(?:general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation", _GFDL),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE} (?:identifier )?isc"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    ("ruby", "ruby", f"(?:the ruby|ruby s) {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document |notice and )*{_LICENSE}",
    ),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|small business|strict|perimeter)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
]

# Rights statements that do not name a specific licence.
_STATEMENT_SIGNATURES = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|use) (?:\\S+ ){0,10}prohibited",
    ),
    ("proprietary", "reproduced", "no part of this \\S+ may be reproduced"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-training",
        "train",
        "may not be used to train (?:ai|machine learning|language models)",
    ),
    ("no-training", "mining", "including (?:those|rights) for text and data mining"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software) is in the public domain",
    ),
    ("public-domain", "mark", "public domain mark"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
]

# Fallback patterns for unidentified licences. Any overlapping higher-priority match overrides them.
_HINT_SIGNATURES = [
    (
        "unknown",
        "licensed",
        "licensed under (?:the terms of )?(?:the |an? )?\\S+(?: \\S+)?",
    ),
    (
        "unknown",
        "license",
        "(?:released|distributed|available) under (?:\\S+ ){1,8}?license",
    ),
    ("unknown", "spdx", "spdx license identifier \\S+"),
    ("unknown", "see", "see (?:the )?(?:license|copying) (?:txt |md )?file"),
]

RULES = tuple(
    Rule(*signature, priority, confidence)
    for signatures, priority, confidence in (
        (_LICENSE_TEXT_SIGNATURES, 5, 1.0),
        (_VERSION_SIGNATURES, 4, 0.95),
        (_NAME_SIGNATURES, 3, 0.8),
        (_STATEMENT_SIGNATURES, 2, 0.6),
        (_HINT_SIGNATURES, 1, 0.3),
    )
    for signature in signatures
)
