"""Wording of well-known licences, of their standard file headers and of notices that name a licence.

Long licences are kept as files named by licence in ``licence_files``. Licences whose copies differ in
titles, numbering, blank lines or addresses are listed with each usual form.
"""

import re
from importlib.resources import files

NOTICES = [
    "Licensed under {name}",
    "Licensed under the {name}",
    'Licensed under the {name} (the "License")',
    "Released under {name}",
    "Released under the {name}",
    "Distributed under the {name}",
    "This work is licensed under {name}",
    "This work is licensed under the {name}",
    "This project is licensed under the {name}",
    "SPDX-License-Identifier: {id}",
]

NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + _AS_IS,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted.\n" + _AS_IS,
    "BSD-2-Clause": _BSD.format(third=""),
    "BSD-3-Clause": _BSD.format(
        third="3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
}
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": [
        "BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "The 2-Clause BSD License",
        "BSD License", "The BSD License",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "The 3-Clause BSD License",
        "BSD License", "The BSD License",
    ],
}

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
_GNU_ONLY = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License version {version} as published by the Free Software Foundation."""
_GNU_KINDS = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + " http://www.apache.org/licenses/LICENSE-2.0"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
to this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
] + [
    (f"{licence}-{suffix}", header.format(work=work, kind=kind, version=version))
    for licence, kind, version in _GNU_KINDS
    for suffix, header in (("or-later", _GNU), ("only", _GNU_ONLY))
    for work in ("program", "library", "file", "software")
]

START, END = "Preamble", "END OF TERMS AND CONDITIONS"
ADDRESS = re.compile("51 Franklin Street.*USA")
OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"


def numberings(text: str) -> list[str]:
    """A short licence with its clauses numbered and, if it has such clauses, with bullets only."""
    return list(dict.fromkeys([text, re.sub(r"(?m)^\d\. ", "- ", text)]))


def layouts(text: str) -> list[str]:
    """A short licence with blank lines at its usual places: none, before the disclaimer, around the clauses."""
    apart = re.sub(r"\n+(?=TH(?:E|IS) SOFTWARE IS)", "\n\n", text)
    listed = re.sub(r"\n(?=(?:1\.|-) )", "\n\n", apart, count=1)
    return list(dict.fromkeys([text, apart, listed, re.sub(r"\n(?=(?:\d\.|-) )", "\n\n", apart)]))


def editions(text: str) -> list[str]:
    """A long licence as published, with the publisher's older address, and its terms without what follows or precedes."""
    forms = [text, ADDRESS.sub(OLD_ADDRESS, text)]
    if END in text:
        forms += [form[: form.index(END) + len(END)] for form in forms]
        forms += [forms[2][text.index(START) :]] if START in text else []
    return list(dict.fromkeys(forms))


def known_texts() -> list[tuple[str, str]]:
    """Pairs of licence id and wording: whole texts in their usual forms, file headers and notices."""
    short = [(k, form) for k, text in TEXTS.items() for form in numberings(text)]
    titled = [(k, f"{title}\n{form}") for k, form in short for title in TITLES[k]]
    laid_out = [(k, layout) for k, form in short for layout in layouts(form)]
    folder = files("marketpanel.llm") / "licence_files"
    long = [(f.name[: -len(".txt")], form) for f in folder.iterdir() for form in editions(f.read_text("utf-8"))]
    notices = [(k, n.format(name=name, id=k)) for k, names in NAMES.items() for name in names for n in NOTICES]
    return laid_out + titled + long + HEADERS + notices
