"""Detection rules for software, content, data and model licenses, in priority order.

Patterns match whole lowercase words separated by single spaces, so "GPL-2.0" is normalized to
``gpl 2 0``. Character classes must not contain a space; ``\\S+`` matches any single word. Every
match must contain one of the rule's keywords. The rarer the keyword, the less often the rule runs.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A base rule's label is reported even if its match is suppressed."""

    label: str
    keywords: str
    pattern: str
    confidence: float
    is_base: bool = False


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:ative)?s?(?: works)?"
_CC_URL = "creativecommons org licenses"
_CC_VERSION = "(?: [1-4] [05])?"
_OSI_URL = "opensource org licenses?"
_GNU_URL = "gnu org (?:licenses|copyleft)(?: old licenses)?"
_SPDX_TAG = "spdx license identifier"

# SPDX tags and URLs that explicitly declare a license.
_DECLARATIONS = (
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX_TAG} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX_TAG} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("proprietary", "spdx", f"{_SPDX_TAG} (?:unlicensed|licenseref proprietary)"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", f"{_OSI_URL} mit(?: license)?"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("gpl-2.0", "gnu", f"{_GNU_URL} gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_URL} gpl 3 0"),
    ("gpl", "gnu", f"{_GNU_URL} gpl"),
    ("lgpl", "gnu", f"{_GNU_URL} lgpl(?: [23] [01])?"),
    ("agpl-3.0", "gnu", f"{_GNU_URL} agpl(?: 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_URL} fdl(?: 1 [123])?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Distinctive phrases from the text of a specific license.
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "included in all copies or substantial portions of the software",
    ),
    ("x11", "consortium", "name of the x consortium shall not be used in advertising"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ncsa",
        "sublicense",
        r"deal with the software without restriction(?: \S+){1,14} sublicense",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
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
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft license for software"),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft license for software"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "foundation gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    ("artistic-1.0", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    ("classpath-exception", "classpath", "subject to the classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
)

# Full license names.
_NAMES = (
    ("agpl-3.0", "affero", f"{_AGPL} {_BY_FSF}{_VERSION}3(?: 0)?"),
    ("agpl", "affero", f"{_AGPL}|(?:gnu )?affero gpl"),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}3(?: 0)?"),
    ("lgpl", "lesser library", _LGPL),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_BY_FSF}{_VERSION}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}2(?: 0)?|version 2 of the {_GPL}",
    ),
    (
        "gpl-3.0",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}3(?: 0)?|version 3 of the {_GPL}",
    ),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de)?(?: gnu)?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? (?:{_LICENSE}d?|lizenz)"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|lizenz)|licenc(?:e|ia) apache",
    ),
    ("mit-0", "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "licence licensed licencia", "mit licen(?:ce|sed)|licenc(?:e|ia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:(?:3|three) clause|new|modified|revised) bsd(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:(?:4|four) clause|original) bsd {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cecill", "cecill", f"cecill (?:free software )?{_LICENSE}|licence cecill"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php-3.01", "php", f"php {_LICENSE} {_VERSION}3 01?"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("shl", "solderpad", f"solderpad (?:hardware )?{_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE}(?: {_VERSION}2(?: 0)?)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "responsible", f"(?:open )?responsible ai {_LICENSE}"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by", "attribution", _CC),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("creative-commons", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "sharing", f"community data {_LICENSE} agreement sharing"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab-2.0", "ouverte", "licence ouverte(?: etalab)?"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
)

# Notices that waive or reserve rights without naming a license.
_NOTICES = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image) is in the public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|use)(?: \S+){0,8} prohibited",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-redistribution", "redistributed", r"may not be(?: \S+){0,4} redistributed"),
    (
        "no-ai-training",
        "train",
        "(?:may|must) not be used to train (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:is|rights are) (?:reserved|prohibited)",
    ),
)

# Abbreviations, which also appear in text that only discusses licenses.
_ABBREVIATIONS = (
    ("agpl-3.0", "agpl agpl3 agplv3", "agpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", "lgpl ?v?3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl gpl2 gplv2", f"gpl ?v?2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl gpl3 gplv3", f"gpl ?v?3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", "gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", "gpl ?v?3(?: 0)?"),
    ("agpl", "agpl", f"(?:gnu|under the) agpl|agpl {_LICENSE}d?"),
    ("lgpl", "lgpl", f"(?:gnu|under the) lgpl|lgpl {_LICENSE}d?"),
    ("gpl", "gpl", f"(?:gnu|under the) gpl|gpl {_LICENSE}d?"),
    ("gfdl", "gfdl fdl", "gfdl(?: 1 [123])?|gnu fdl"),
    ("apache-2.0", "apache", "apache v?2 0"),
    ("bsd-2-clause", "bsd", f"bsd 2 clause(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd", f"bsd 3 clause(?: {_LICENSE})?"),
    ("bsd-4-clause", "bsd", f"bsd 4 clause(?: {_LICENSE})?"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("mpl-2.0", "mpl mpl2 mplv2", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "epl", "epl v?1 0"),
    ("epl-2.0", "epl", "epl v?2 0"),
    ("cddl", "cddl", "cddl v?1 [01]"),
    ("eupl", "eupl", "eupl v?1 [012]"),
    ("cecill", "cecill", "cecill (?:b|c|v?2 [01])"),
    ("sspl-1.0", "sspl", "sspl v?1(?: 0)?"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("ofl-1.1", "ofl", "ofl v?1 1"),
    ("odbl-1.0", "odbl", "odbl(?: v?1 0)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})|under cc by"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
)

# The three most common license families, reported whenever they are mentioned.
_BASE_RULES = (
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "license", "general public license"),
)

RULES = (
    *(LicenseRule(*entry, confidence=0.99) for entry in _DECLARATIONS),
    *(LicenseRule(*entry, confidence=0.95) for entry in _LICENSE_TEXTS),
    *(LicenseRule(*entry, confidence=0.9) for entry in _NAMES),
    *(LicenseRule(*entry, confidence=0.85) for entry in _NOTICES),
    *(LicenseRule(*entry, confidence=0.8) for entry in _ABBREVIATIONS),
    *(LicenseRule(*entry, confidence=0.8, is_base=True) for entry in _BASE_RULES),
)
