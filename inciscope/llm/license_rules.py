"""Sentence patterns for licence notices, and the rules that map them to licences.

Patterns match normalised sentences: lowercased, with punctuation collapsed to single spaces and
the spelling "license". Licences are named by their SPDX identifier where one exists.
"""

from typing import NamedTuple

_GRANT = (
    r"(?:(?<!not )(?:licensed|released|distributed|published|available|provided|modify it) under"
    r" (?:the terms of )?(?:the |an? )?|subject to the terms of the "
    r"|(?:spdx )?license identifier |^license )"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?"
_COMMONS = r"(?:cc by|creative commons attribution)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"

# Licence name patterns for one-sentence notices. If one is a prefix of another, the longer is first.
_NAMES = {
    "Mit": r"mit",
    "Isc": r"isc",
    "Bsd3": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "Bsd2": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Apache2": rf"apache{_VERSION}2",
    "Mpl2": rf"(?:mozilla public|mpl){_VERSION}2",
    "Agpl3": rf"(?:gnu )?(?:affero general public license|agpl){_VERSION}3",
    "Lgpl3": rf"{_LGPL}{_VERSION}3",
    "Lgpl21": rf"{_LGPL}{_VERSION}2 1",
    "Gpl3": rf"{_GPL}(?:{_VERSION}|v)3",
    "Gpl2": rf"{_GPL}(?:{_VERSION}|v)2",
    "Gpl": _GPL,
    "Cc0": r"(?:cc0|creative commons zero)",
    "CcByNcSa": rf"{_COMMONS} (?:nc sa|non ?commercial share ?alike)",
    "CcByNcNd": rf"{_COMMONS} (?:nc nd|non ?commercial no ?deriv[a-z]*)",
    "CcByNc": rf"{_COMMONS} (?:nc|non ?commercial)",
    "CcByNd": rf"{_COMMONS} (?:nd|no ?deriv[a-z]*)",
    "CcBySa": rf"{_COMMONS} (?:sa|share ?alike)",
    "CcBy": _COMMONS,
}

# The pattern for each standard sentence, keyed by sentence identifier.
SENTENCES = {
    **{f"Under{name}": _GRANT + pattern for name, pattern in _NAMES.items()},
    "Copyright": r"copyright (?:c )?[12][0-9]{3}",
    "AllRights": r"all rights reserved",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy"
    r" of this software",
    "MitCondition": r"the above copyright notice and this permission notice shall be included",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "BsdPermission": r"redistribution and use in source and binary forms with or without"
    r" modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Unencumbered": r"this is free and unencumbered software released into the public domain",
    "AsIs": r"software is provided (?:by (?:[a-z]+ ){1,12})?as is",
    "UnderOther": r"(?<!not )licensed under|spdx license identifier",
}

# Clauses that qualify the known sentence they appear in.
CLAUSES = {
    "OrLater": r"or (?:at your option )?(?:any )?later",
    "Version4": r"4 0",
    "Version3": r"(?<![0-9] )3 0",
}

# Prefilter keywords: every sentence in `SENTENCES` contains at least one of these substrings.
LICENSE_KEYWORDS = ("licen", "right", "under", "software", "redistribution")

# Ordered from least to most restrictive.
LICENSE_CLASSES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence, its class, and a regex over space-separated sentence identifiers."""

    license: str
    license_class: str
    sequence: str


_GNU = (
    ("AGPL-3.0", "copyleft", "UnderAgpl3"),
    ("LGPL-3.0", "weak_copyleft", "UnderLgpl3"),
    ("LGPL-2.1", "weak_copyleft", "UnderLgpl21"),
    ("GPL-3.0", "copyleft", "UnderGpl3"),
    ("GPL-2.0", "copyleft", "UnderGpl2"),
)
_CREATIVE_COMMONS = (
    ("CC-BY-NC-SA", "restricted", "UnderCcByNcSa"),
    ("CC-BY-NC-ND", "restricted", "UnderCcByNcNd"),
    ("CC-BY-NC", "restricted", "UnderCcByNc"),
    ("CC-BY-ND", "restricted", "UnderCcByNd"),
    ("CC-BY-SA", "copyleft", "UnderCcBySa"),
    ("CC-BY", "permissive", "UnderCcBy"),
)
_BSD = "BsdPermission BsdSource BsdBinary"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule("BSD-4-Clause", "permissive", f"{_BSD} BsdAdvertising BsdEndorsement"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement|UnderBsd3"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD}|UnderBsd2"),
    LicenseRule("MIT", "permissive", "MitPermission MitCondition|UnderMit"),
    LicenseRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenseRule("ISC", "permissive", "IscPermission|UnderIsc"),
    LicenseRule("Apache-2.0", "permissive", "UnderApache2"),
    LicenseRule("MPL-2.0", "weak_copyleft", "UnderMpl2"),
    *(
        LicenseRule(name + suffix, license_class, sentence + clause)
        for name, license_class, sentence in _GNU
        for suffix, clause in (("-or-later", " OrLater"), ("-only", ""))
    ),
    LicenseRule("GPL-1.0-or-later", "copyleft", "UnderGpl"),
    *(
        LicenseRule(name + suffix, license_class, sentence + clause)
        for name, license_class, sentence in _CREATIVE_COMMONS
        for suffix, clause in (("-4.0", " Version4"), ("-3.0", " Version3"), ("", ""))
    ),
    LicenseRule("CC0-1.0", "public_domain", "UnderCc0"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered"),
    LicenseRule("Unknown", "unknown", "UnderOther|MitPermission|BsdPermission"),
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRights"),
)
