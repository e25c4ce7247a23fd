"""Notices and short texts by which common licences are recognised.

Wordings that differ little, such as those of the Creative Commons or the GNU licences, are all listed:
the closest one has the most equal words and counts.
"""

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT'
    " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
)

_BSD_START = (
    "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code must retain the"
    " above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form"
    " must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution. "
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by the copyright holder. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission. "
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED'
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
    " PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY"
    " DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER"
    " CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

_GNU = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))


def _gnu_notices() -> list[tuple[str, str]]:
    """The file headers of the GNU licences, and sentences that name one."""
    found = []
    for short, name, versions in _GNU:
        for version in versions:
            number = version.removesuffix(".0")
            terms = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            publisher = "as published by the Free Software Foundation"
            found += [
                (f"{short}-{version}", f"This work is licensed under the GNU {name}, version {number}"),
                (f"{short}-{version}-only", f"{terms} {publisher}, version {number} of the License."),
                (f"{short}-{version}-only", f"{terms} version {number} {publisher}."),
                (f"{short}-{version}-or-later", f"{terms} {publisher}, either version {number} of the License, or (at your"
                 " option) any later version."),
            ]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The usual sentence, the name and the short notice of every Creative Commons licence with attribution."""
    found = []
    for kind in _CC_KINDS:
        name = "-".join(_CC_PARTS[part] for part in kind.split("-"))
        # up to version 3.0 the last part was called NoDerivs
        names = sorted({name, name.replace("NoDerivatives", "NoDerivs")})
        for version, reach in _CC_VERSIONS:
            found.append((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}"))
            for each in names:
                full = f"Creative Commons {each} {version}"
                found += [
                    (f"CC-{kind}-{version}", full),
                    (f"CC-{kind}-{version}", f"This work is licensed under a {full} {reach} License"),
                ]
    return found


#: SPDX identifier and wording; a notice that grants nothing has a name of SPDX's form for other terms.
LICENSE_TEXTS = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_START + _BSD_WARRANTY),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD_START + "3. " + _BSD_NAMES + _BSD_WARRANTY),
    ("BSD-4-Clause", _BSD_START + _BSD_ADVERTISING + "4. " + _BSD_NAMES + _BSD_WARRANTY),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0"),
    *_creative_commons_notices(),
    *_gnu_notices(),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
     " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
     ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
     " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
     " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
     " conditions: The above copyright notice and this permission notice shall be included in all copies or"
     " substantial portions of the Software. " + _WARRANTY),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
