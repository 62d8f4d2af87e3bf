"""Templates for detecting common licences: standard texts, file headers and one-line notices."""

from __future__ import annotations

from typing import NamedTuple

# Licence usage categories, ordered from least to most restrictive.
USAGES = ("public-domain", "permissive", "share-alike", "non-commercial", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, SHARE_ALIKE, NON_COMMERCIAL, PROPRIETARY = USAGES


class Template(NamedTuple):
    """A licence text template with its SPDX-style id and usage category from `USAGES`."""

    license: str
    usage: str
    text: str


# Maps each licence id to its usage category and the names used for it in notices.
_LICENSE_DEFINITIONS = {
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0", "Creative Commons Zero 1.0 Universal"),
    "Unlicense": (PUBLIC_DOMAIN, "the Unlicense"),
    "MIT": (PERMISSIVE, "the MIT License"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "CC-BY-4.0": (
        PERMISSIVE,
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "MPL-2.0": (SHARE_ALIKE, "the Mozilla Public License, Version 2.0"),
    "GPL-2.0": (SHARE_ALIKE, "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": (SHARE_ALIKE, "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": (SHARE_ALIKE, "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (SHARE_ALIKE, "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": (SHARE_ALIKE, "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        SHARE_ALIKE,
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        NON_COMMERCIAL,
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        NON_COMMERCIAL,
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        NON_COMMERCIAL,
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "All-Rights-Reserved": (PROPRIETARY,),
}
_NOTICES = ("Licensed under {}.", "This work is licensed under {}.")

# The standard texts and file headers of the licences that are commonly quoted in full.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_TEXTS = {
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(license_id, usage, notice.format(name))
        for license_id, (usage, *names) in _LICENSE_DEFINITIONS.items()
        for name in names
        for notice in _NOTICES
    ),
    *(
        Template(license_id, usage, f"SPDX-License-Identifier: {license_id}")
        for license_id, (usage, *names) in _LICENSE_DEFINITIONS.items()
        if names
    ),
    *(
        Template(license_id, _LICENSE_DEFINITIONS[license_id][0], text)
        for license_id, text in _TEXTS.items()
    ),
)
