"""Licence sentence patterns and the rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions that match an entire normalised sentence: lowercase
words and numbers separated by single spaces, with ``license`` spelt with an s. Rule patterns are
regular expressions over sentence identifiers. Licences are named by their SPDX identifiers.
"""

_ANY_SUFFIX = "(?: .*)?"
_SUBJECT = r"(?:(?!.*\b(?:not|never|no longer|isn t|aren t)\b.{0,30} under ).{0,120} )?"
_LICENSED_UNDER = (
    _SUBJECT
    + "(?:licensed|released|distributed|published|provided|available|made available)"
    "(?: to you)? under (?:the terms of )?(?:the |a |an )?"
)
_FREE_SOFTWARE = ".{0,80} is free software you can redistribute it and or modify it under the terms of the "
_SPDX_TAG = "spdx license identifier "
_OR_LATER = ".* (?:or later|any later version)"

# Name pattern and versions for each GNU licence.
_GNU_LICENSES = {
    "AGPL": ("(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.1", "2.0", "3.0"),
    ),
    "GPL": ("(?:gnu )?(?:general public license|gpl)", ("2.0", "3.0")),
}

# Creative Commons licence terms, in abbreviated or full form.
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_KINDS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            prefix = (
                f"{name}(?: as published by the free software foundation)?(?: either)?"
            )
            patterns[f"{family}-{version}-or-later"] = (
                prefix + _version_pattern(version) + _OR_LATER
            )
            patterns[f"{family}-{version}-only"] = prefix + _version_pattern(version)
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    return {
        f"CC-{kind}-{version}": "(?:cc|creative commons) "
        + " ".join(_CC_TERMS[term] for term in kind.split("-"))
        + _version_pattern(version)
        for kind in _CC_KINDS
        for version in ("3.0", "4.0")
    }


# Name patterns for licences that can be granted in a single sentence.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    "MIT": "(?:mit|expat)(?: license|$)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "ISC": "isc(?: license|$)",
    "MPL-2.0": "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    "EPL-2.0": "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero)",
    "Unlicense": "unlicense",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# Matches the text preceding the licence name in a grant sentence.
GRANT_PATTERN = f"(?:{_LICENSED_UNDER}|{_FREE_SOFTWARE}|{_SPDX_TAG}|this source code form is subject to the terms of the )"

# Known sentence patterns, keyed by identifier. The first match takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": GRANT_PATTERN + pattern + _ANY_SUFFIX
        for name, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy"
    " of this software" + _ANY_SUFFIX,
    "mit_notice": "the above copyright notice and this permission notice .*be included"
    + _ANY_SUFFIX,
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted" + _ANY_SUFFIX,
    "bsd_permission": "redistribution and use in source and binary forms with or without"
    " modification are permitted" + _ANY_SUFFIX,
    "bsd_source": "redistributions of source code must retain" + _ANY_SUFFIX,
    "bsd_binary": "redistributions in binary form must reproduce" + _ANY_SUFFIX,
    "bsd_advertising": "all advertising materials mentioning features or use"
    + _ANY_SUFFIX,
    "bsd_endorsement": "(?:neither )?the names? .* be used to endorse or promote products"
    + _ANY_SUFFIX,
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public_domain": "this .{0,40}(?:is|been)(?: hereby)?(?: placed| released| dedicated)?"
    " (?:in|into|to) the public domain" + _ANY_SUFFIX,
    "as_is": "(?:the|this) software is provided .*as is" + _ANY_SUFFIX,
    "no_warranty": ".{0,80} is distributed in the hope that it will be useful"
    + _ANY_SUFFIX,
    "all_rights_reserved": "(?:(?:copyright|c|[0-9]{4}) .{0,120})?all rights reserved",
    "copyright": "copyright (?:c |[0-9]{4}).*",
}

# Sentences containing none of these stems are skipped as unrelated to licensing.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "public domain",
    "advertising",
    "endorse",
    "ed under",
    "available under",
)

# (licence, sentence sequence) pairs in precedence order. A rule consumes the sentences it matches.
RULES = (
    (
        "BSD-4-Clause",
        "<bsd_permission><bsd_source><bsd_binary><bsd_advertising><bsd_endorsement>",
    ),
    ("BSD-3-Clause", "<bsd_permission><bsd_source><bsd_binary><bsd_endorsement>"),
    ("BSD-2-Clause", "<bsd_permission><bsd_source><bsd_binary>"),
    ("MIT", "<mit_permission><mit_notice>"),
    ("MIT-0", "<mit_permission><as_is>"),
    ("ISC", "<isc_permission><as_is>"),
    ("Unlicense", "<unencumbered>"),
    *((name, f"<grant:{name}>") for name in _LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", "<public_domain>"),
    ("LicenseRef-All-Rights-Reserved", r"^(?!.*\[).*<all_rights_reserved>"),
)
