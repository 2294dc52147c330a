"""Standard notices of common public licenses, used as templates by the ``licenses`` module."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the ``label`` assigned to its matches.

    Related notices differ by only a word or two, so a matching block is labelled only if it contains every word in
    ``needs`` and no word in ``rules_out``.
    """

    label: str
    text: str
    needs: str = ""
    rules_out: str = ""


# Each entry is (label, license name, required words, excluded words that indicate a related license).
GNU_LICENSES = [
    ("gpl", "GNU General Public License", "gnu", "lesser affero library"),
    ("lgpl", "GNU Lesser General Public License", "lesser", ""),
    ("agpl", "GNU Affero General Public License", "affero", ""),
]
OTHER_LICENSES = [
    ("apache", "Apache License, Version 2.0", "apache", ""),
    ("bsd", "BSD License", "bsd", ""),
    ("epl", "Eclipse Public License", "eclipse", ""),
    ("gfdl", "GNU Free Documentation License", "gnu documentation", ""),
    ("isc", "ISC License", "isc", ""),
    ("mit", "MIT License", "mit", ""),
    ("mpl", "Mozilla Public License", "mozilla", ""),
    ("odbl", "Open Database License", "open database", ""),
]

# Optional Creative Commons conditions in addition to attribution, and their valid combinations.
CC_CONDITIONS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
CC_COMBINATIONS = [[], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]]

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
NOTICE_TEMPLATES = [
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "fee",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
]


def _creative_commons_templates(conditions: list[str]) -> list[LicenseTemplate]:
    """Build templates for the short and full names of a Creative Commons license."""
    label = "-".join(["cc", "by", *conditions])
    excluded_codes = [code for code in CC_CONDITIONS if code not in conditions]
    names, excluded_names = (
        " ".join(map(CC_CONDITIONS.get, codes))
        for codes in (conditions, excluded_codes)
    )
    return [
        LicenseTemplate(
            label, f"Licensed under {label} 4.0", label, " ".join(excluded_codes)
        ),
        LicenseTemplate(
            label,
            f"Creative Commons Attribution {names} 4.0 International License",
            names,
            excluded_names,
        ),
    ]


STANDARD_TEMPLATES = (
    *NOTICE_TEMPLATES,
    *(
        LicenseTemplate(label, GNU_NOTICE.format(name), *words)
        for label, name, *words in GNU_LICENSES
    ),
    *(
        LicenseTemplate(label, f"Licensed under the {name}", *words)
        for label, name, *words in GNU_LICENSES + OTHER_LICENSES
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label, *_ in GNU_LICENSES + OTHER_LICENSES
    ),
    *(
        template
        for conditions in CC_COMBINATIONS
        for template in _creative_commons_templates(conditions)
    ),
)
