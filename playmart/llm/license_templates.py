"""Text templates for common public licenses and the notices that refer to them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference ``text`` for ``license``. A match must include the words in ``required``."""

    license: str
    text: str
    required: str = ""


# SPDX identifier, common name, and the keywords required to distinguish it from other licenses.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "mit"),
    ("ISC", "the ISC License", "isc"),
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3"),
    ("MPL-2.0", "the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "general public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "general public 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "affero"),
    ("CC0-1.0", "CC0 1.0", "cc0"),
)

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license texts and file headers, as published by the license stewards.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
_UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)


def _build_notice_templates(
    license: str, name: str, required: str
) -> list[LicenseTemplate]:
    prefixes = (
        "Licensed under",
        "Released under",
        "Distributed under",
        "under the terms of",
    )
    return [
        LicenseTemplate(license, f"{prefix} {name}", f"under {required}")
        for prefix in prefixes
    ]


def _build_gnu_header_template(
    license: str, kind: str, version: str
) -> LicenseTemplate:
    return LicenseTemplate(
        license, _GNU_HEADER.format(kind=kind, version=version), f"{kind} {version}"
    )


LICENSE_TEMPLATES = (
    *(notice for entry in _LICENSE_NAMES for notice in _build_notice_templates(*entry)),
    *(
        notice
        for short_name, full_name in _CREATIVE_COMMONS_CONDITIONS.items()
        for name, required in (
            (f"CC {short_name} 4.0", f"cc {short_name} 4"),
            (
                f"a Creative Commons {full_name} 4.0 International License",
                f"{full_name} 4",
            ),
        )
        for notice in _build_notice_templates(f"CC-{short_name}-4.0", name, required)
    ),
    LicenseTemplate("MIT", MIT_TEXT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"),
    _build_gnu_header_template("GPL-2.0", "General", "2"),
    _build_gnu_header_template("GPL-3.0", "General", "3"),
    _build_gnu_header_template("LGPL-2.1", "Lesser General", "2.1"),
    _build_gnu_header_template("LGPL-3.0", "Lesser General", "3"),
    _build_gnu_header_template("AGPL-3.0", "Affero General", "3"),
    LicenseTemplate("MPL-2.0", _MPL_HEADER, "mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE_TEXT, "unencumbered"),
    LicenseTemplate("LicenseRef-all-rights-reserved", "All rights reserved."),
)
