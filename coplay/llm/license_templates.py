"""Notice templates for detecting common licences, using their official wording."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice with required phrases that must match verbatim and forbidden ones that indicate another licence."""

    label: str
    text: str
    required: tuple[str, ...]
    forbidden: tuple[str, ...] = ()


# Names that count as a mention of a licence family anywhere in a text.
FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, name, version) for licences whose notices identify them by name and version.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_VERSIONED_LICENSES = (
    *_GNU_LICENSES,
    ("apache-2.0", "Apache License", "2.0"),
    ("bsl-1.0", "Boost Software License", "1.0"),
    ("epl-2.0", "Eclipse Public License", "2.0"),
    ("gfdl-1.3", "GNU Free Documentation License", "1.3"),
    ("mpl-2.0", "Mozilla Public License", "2.0"),
)

# Creative Commons licence abbreviations mapped to their full names.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

TEMPLATES = (
    *(
        LicenseTemplate(
            label, f"under the {name}, version {version}", (name, f"version {version}")
        )
        for label, name, version in _VERSIONED_LICENSES
    ),
    *(
        LicenseTemplate(
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the {name} as published
            by the Free Software Foundation, either version {version} of the License""",
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{short_name.lower()}-4.0", f"licensed under {name}", (name,)
        )
        for short_name, full_name in _COMMONS_TERMS.items()
        for name in (f"CC {short_name} 4.0", f"Creative Commons {full_name} 4.0")
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "bsd-2-clause",
        _BSD_CONDITIONS,
        ("source and binary forms", "must reproduce"),
        ("neither the name",),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
        ("source and binary forms", "endorse or promote"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved.", ("all rights reserved",)
    ),
)
