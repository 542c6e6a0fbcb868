"""Patterns for known licence sentences, and rules that map sentence sequences to licences."""

# Keyword prefilter: a sentence is scanned only if it contains a word starting with one of these.
LEGAL_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "lgpl",
    "agpl",
    "advertising",
    "misrepresented",
)

# Matches phrases such as "licensed under" that introduce a licence name, unless they are negated.
_UNDER = (
    r"(?:(?<!not |never |no longer )(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|subject to|^license)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_GNU_VERSION = r"(?: as published by the free software foundation)?(?: either)? (\d(?:\.1)?)(?:\.0)?"
_CREATIVE_COMMONS = r"(by(?: nc)?(?: sa| nd)? \d\.\d)"

# Maps sentence identifiers to regexes over normalised sentences. A capture group becomes the identifier's parameter.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"copyright (?:c )?\d{4}",
    "RESERVED": r"all rights reserved",
    "SPDX": r"spdx license identifier (\w+(?: \d clause|(?: by| nc| sa| nd)* \d(?:\.\d)?(?: only| or later)?)?)",
    "MIT_NAMED": rf"{_UNDER} mit",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included in all copies",
    "ISC_NAMED": rf"{_UNDER} isc",
    "ISC_GRANT": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "ISC_NOTICE": r"provided that the above copyright notice and this permission notice appear in all copies",
    "BSD_NAMED": rf"{_UNDER} (?=bsd \d clause|\d clause bsd)(?:bsd )?([234]) clause",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSE": r"be used to endorse or promote products derived from this software without specific prior",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "BOOST_NAMED": rf"{_UNDER} boost software license",
    "APACHE_NAMED": rf"(?:{_UNDER}|to you under the) apache(?: software)?(?: license)? (\d(?:\.1)?)(?:\.0)?",
    "APACHE_COPY": r"you may obtain a copy of the license at",
    "APACHE_TERMS": r"see the license for the specific language governing permissions",
    "MPL_NAMED": rf"{_UNDER} (?:mozilla public license|mpl) (\d\.\d)",
    "EPL_NAMED": rf"{_UNDER} (?:eclipse public license|epl) (\d\.\d)",
    "GPL_NAMED": rf"{_UNDER} (?:gnu )?(?:general public license(?: gpl)?|gpl)(?:{_GNU_VERSION})?",
    "LGPL_NAMED": rf"{_UNDER} (?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)(?:{_GNU_VERSION})?",
    "AGPL_NAMED": rf"{_UNDER} (?:gnu )?(?:affero general public license(?: agpl)?|agpl)(?:{_GNU_VERSION})?",
    "OR_LATER": r"\d(?: of the license)? or(?: at your option)? (?:any )?later",
    "GNU_DETAILS": r"see the gnu (?:\w+ )?general public license for more details",
    "GNU_COPY": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "CC_NAMED": rf"(?:{_UNDER} cc|^cc|creativecommons org licenses) {_CREATIVE_COMMONS}",
    "CC0_NAMED": rf"{_UNDER} (?:cc )?(?:cc0|cc zero)|creativecommons org publicdomain zero",
    "UNLICENSE": r"this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"(?<!not |software )(?:dedicated to|released into|placed in|work is in) the public domain",
    "AS_IS": r"(?:is provided|distributed on an)(?: by [a-z ]{1,60}?)? as is|but without any warranty",
    "NOT_LIABLE": r"in no event (?:shall|will) .{1,120}? be (?:held )?liable",
}

_GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}
_GNU_LICENSES = [
    (f"{family}-{float(version)}", f"{family}_NAMED:{version}")
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
]
# SPDX identifiers whose canonical spelling is mixed case.
_MIXED_CASE = (
    "Apache-1.1",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD-4-Clause",
    "Unlicense",
    "Zlib",
)

# (licence, sentence identifiers) pairs. Rules consume their matches in order, so a longer rule must precede its prefix.
# `NAME:x` matches parameter x; `NAME:*` matches any parameter and substitutes it for the `*` in the licence.
RULES = (
    ("BSD-4-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSE"),
    ("BSD-3-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"),
    ("BSD-2-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS"),
    ("BSD-*-Clause", "BSD_NAMED:*"),
    ("MIT", "MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "MIT_GRANT AS_IS"),
    ("MIT", "MIT_NAMED"),
    ("ISC", "ISC_GRANT ISC_NOTICE"),
    ("0BSD", "ISC_GRANT AS_IS"),
    ("ISC", "ISC_NAMED"),
    ("Zlib", "ZLIB_GRANT ZLIB_ORIGIN"),
    ("BSL-1.0", "BOOST_NAMED"),
    ("Apache-2.0", "APACHE_NAMED:2"),
    ("Apache-1.1", "APACHE_NAMED:1.1"),
    ("MPL-*", "MPL_NAMED:*"),
    ("EPL-*", "EPL_NAMED:*"),
    *((f"{name}-or-later", f"{sentence} OR_LATER") for name, sentence in _GNU_LICENSES),
    *((f"{name}-only", sentence) for name, sentence in _GNU_LICENSES),
    # A GNU licence named without a version allows any version to be used.
    *(
        (f"{family}-{float(versions[0])}-or-later", f"{family}_NAMED")
        for family, versions in _GNU_VERSIONS.items()
    ),
    ("CC-*", "CC_NAMED:*"),
    ("CC0-1.0", "CC0_NAMED"),
    ("Unlicense", "UNLICENSE"),
    ("LicenseRef-Public-Domain", "PUBLIC_DOMAIN"),
    *((name, f"SPDX:{name.upper()}") for name in _MIXED_CASE),
    ("*-only", "SPDX:*-ONLY"),
    ("*-or-later", "SPDX:*-OR-LATER"),
    ("*", "SPDX:*"),
)
# Fallback for texts that contain "all rights reserved" but no recognised licence grant.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence categories, most restrictive first, mapped to regexes over licence identifiers.
CATEGORIES = {
    "proprietary": ALL_RIGHTS_RESERVED,
    "non_commercial": r"CC-BY-NC",
    "no_derivatives": r"CC-BY-ND",
    "copyleft": r"[AL]?GPL|MPL|EPL|CC-BY-SA",
    "permissive": r"MIT|ISC|0?BSD|Zlib|BSL|Apache|CC-BY",
    "public_domain": r"CC0|Unlicense|LicenseRef-Public-Domain",
}
