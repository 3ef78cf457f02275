"""Text templates for common licences, keyed by SPDX identifier."""

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under the terms of",
)

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons 4.0 licence variants, mapping each abbreviation to its full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# First paragraph of the GNU file header, and the name and version to substitute for each licence.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)
_GNU_VARIANTS = {
    "AGPL-3.0-or-later": ("Affero General", "3"),
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
}

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:"
)
_MIT_CONDITIONS = (
    " The above copyright notice and this permission notice shall be included in all copies or"
    ' substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF'
    " ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,"
    " FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
    " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION"
    " OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR"
    " THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_NUMBERED = _BSD_CLAUSES.replace("Redistributions", "{}. Redistributions").format(
    1, 2
)
_BSD_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS'
    " OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,"
    " EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE"
    " GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED"
    " AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING"
    " NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED"
    " OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Full licence texts or their distinguishing paragraphs.
_LICENSE_TEXTS = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("BSD-2-Clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("BSD-2-Clause", _BSD_NUMBERED + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_NUMBERED + " 3." + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_CONDITIONS),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def get_standard_templates() -> list[tuple[str, str]]:
    """Return ``(license, text)`` pairs for notices, SPDX tags, file headers and short texts."""
    cc_name_format = "a Creative Commons {} 4.0 International License"
    names = _LICENSE_NAMES | {
        f"CC-{abbrev}-4.0": [f"CC {abbrev} 4.0", cc_name_format.format(full_name)]
        for abbrev, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    }
    return [
        *(
            (spdx_id, f"{prefix} {name}")
            for spdx_id in names
            for name in names[spdx_id]
            for prefix in _NOTICE_PREFIXES
        ),
        *(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in [*names, *_GNU_VARIANTS]
        ),
        *(
            (spdx_id, _GNU_HEADER.format(*format_args))
            for spdx_id, format_args in _GNU_VARIANTS.items()
        ),
        *_LICENSE_TEXTS,
    ]
