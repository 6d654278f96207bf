"""Sentence patterns for common public licence notices, and the rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public-domain")

# Prefilter: only sentences that contain one of these (case-insensitive) are matched against the patterns.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "warrant",
    "permission",
    "public domain",
    "commons",
    "gpl",
    "bsd",
    "cc0",
    "cc by",
    "cc-by",
)

_GRANT = "(?<!not )(?:licensed|released|distributed|available|published|provided|redistribute it and or modify it)"
_UNDER = f"(?:{_GRANT} under(?: the terms of)?(?: the| an?)?|spdx license identifier|^license)"
_GPL = "general public license|gpl"
_CC = f"{_UNDER} (?:cc|creative commons) (?:by|attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_GNU_VERSION = "(?:public license|[al]?gpl)(?: as published by the free software foundation)?(?: either)?(?: version)?"

# Maps each sentence ID to a regex over the normalised sentence (lowercase, without punctuation).
SENTENCE_PATTERNS = {
    "Copyright": "copyright (?:c )?[0-9]{4}",
    "AllRights": "all rights reserved",
    "Proprietary": "(?:copying|distribution|reproduction) .{0,80}without .{0,40}permission .{0,60}is .{0,10}prohibited",
    "MitName": f"{_UNDER} mit|^(?:the )?mit license",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "IscName": f"{_UNDER} isc",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "IscNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "Bsd2Name": f"{_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Name": f"{_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdEndorse": "used to endorse or promote products derived from this software without specific prior written",
    "Apache2Name": f"{_UNDER} apache(?: software)?(?: license)?(?: version)? 2(?:\\.0)?",
    "ApacheComply": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "software distributed under the license is distributed on an as is basis",
    "ApacheSee": "see the license for the specific language governing permissions",
    "Mpl2Name": f"(?:{_UNDER}|subject to the terms of the) (?:mozilla public license|mpl)(?: version)? 2(?:\\.0)?",
    "AgplName": f"{_UNDER} (?:gnu )?(?:affero (?:{_GPL})|agpl)",
    "LgplName": f"{_UNDER} (?:gnu )?(?:(?:lesser|library) (?:{_GPL})|lgpl)",
    "GplName": f"{_UNDER} (?:gnu )?(?:{_GPL})",
    "Gnu2": f"{_GNU_VERSION} 2(?:\\.0)?\\+?",
    "Gnu21": f"{_GNU_VERSION} 2\\.1\\+?",
    "Gnu3": f"{_GNU_VERSION} 3(?:\\.0)?\\+?",
    "OrLater": "or (?:at your option )?(?:any )?later|[0-9]\\+",
    "GnuAsIs": "distributed in the hope that it will be useful but without any warranty",
    "GnuSee": "see the gnu (?:affero |lesser |library )?general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "CcByNcNd": f"{_CC} {_NC} {_ND}",
    "CcByNcSa": f"{_CC} {_NC} {_SA}",
    "CcByNc": f"{_CC} {_NC}(?! (?:{_ND}|{_SA})\\b)",
    "CcByNd": f"{_CC} {_ND}",
    "CcBySa": f"{_CC} {_SA}",
    "CcBy": f"{_CC}(?! (?:{_NC}|{_ND}|{_SA})\\b)",
    "Cc3": f"(?:by|attribution|{_NC}|{_SA}|{_ND})(?: license)?(?: version)? 3\\.0",
    "Cc4": f"(?:by|attribution|{_NC}|{_SA}|{_ND})(?: license)?(?: version)? 4\\.0",
    "Cc0Name": f"{_UNDER} (?:cc0|creative commons (?:zero|cc0))",
    "Unlicense": f"{_UNDER} unlicense|this is free and unencumbered software",
    "PublicDomain": "(?<!not )(?:released|placed|dedicated) (?:in|to|into) the public domain",
}


class LicenceRule(NamedTuple):
    """A licence (SPDX ID where available) and its ordered sentence IDs. "A|B" matches either; "A?" is optional."""

    licence: str
    category: str
    sentences: str


def _build_grant_rule(licence: str, category: str, sentences: str) -> LicenceRule:
    """Build a rule that treats an "all rights reserved" directly before the grant as part of the same notice."""
    return LicenceRule(licence, category, f"AllRights? {sentences}")


def _build_gnu_rules(
    name: str, sentence_id: str, versions: dict[str, str]
) -> list[LicenceRule]:
    versioned_rules = [
        _build_grant_rule(
            f"{name}-{version}-{suffix}",
            "copyleft",
            f"{sentence_id} {version_id} {or_later_id}",
        )
        for version, version_id in versions.items()
        for suffix, or_later_id in (("or-later", "OrLater"), ("only", ""))
    ]
    return [*versioned_rules, _build_grant_rule(name, "copyleft", sentence_id)]


def _build_creative_commons_rules(
    name: str, category: str, sentence_id: str
) -> list[LicenceRule]:
    versions = (("-4.0", "Cc4"), ("-3.0", "Cc3"), ("", ""))
    return [
        _build_grant_rule(name + suffix, category, f"{sentence_id} {version_id}")
        for suffix, version_id in versions
    ]


RULES = (
    _build_grant_rule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorse"
    ),
    _build_grant_rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    _build_grant_rule("BSD-3-Clause", "permissive", "Bsd3Name"),
    _build_grant_rule("BSD-2-Clause", "permissive", "Bsd2Name"),
    _build_grant_rule("MIT", "permissive", "MitGrant MitNotice"),
    _build_grant_rule("MIT-0", "permissive", "MitGrant MitAsIs"),
    _build_grant_rule("MIT", "permissive", "MitName"),
    _build_grant_rule("ISC", "permissive", "IscGrant IscNotice"),
    _build_grant_rule("0BSD", "permissive", "IscGrant"),
    _build_grant_rule("ISC", "permissive", "IscName"),
    _build_grant_rule("Apache-2.0", "permissive", "Apache2Name"),
    _build_grant_rule("MPL-2.0", "copyleft", "Mpl2Name"),
    *_build_gnu_rules("AGPL", "AgplName", {"3.0": "Gnu3"}),
    *_build_gnu_rules(
        "LGPL", "LgplName", {"3.0": "Gnu3", "2.1": "Gnu21", "2.0": "Gnu2"}
    ),
    *_build_gnu_rules("GPL", "GplName", {"3.0": "Gnu3", "2.0": "Gnu2"}),
    *_build_creative_commons_rules("CC-BY-NC-ND", "restricted", "CcByNcNd"),
    *_build_creative_commons_rules("CC-BY-NC-SA", "restricted", "CcByNcSa"),
    *_build_creative_commons_rules("CC-BY-NC", "restricted", "CcByNc"),
    *_build_creative_commons_rules("CC-BY-ND", "restricted", "CcByNd"),
    *_build_creative_commons_rules("CC-BY-SA", "copyleft", "CcBySa"),
    *_build_creative_commons_rules("CC-BY", "permissive", "CcBy"),
    _build_grant_rule("CC0-1.0", "public-domain", "Cc0Name"),
    _build_grant_rule("Unlicense", "public-domain", "Unlicense PublicDomain?"),
    _build_grant_rule("Public-Domain", "public-domain", "PublicDomain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "AllRights|Proprietary"),
)
