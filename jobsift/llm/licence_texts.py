"""Built-in licences: common short texts, standard headers and one-line notices.

Names are SPDX identifiers. Long texts, such as the full GPL, can be added from any table of licence texts.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The standard wording of each licence or header, without title and copyright line.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

ISC_DISCLAIMER = """\
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Identifier, title and version of the GNU licences.
GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# The elements of Creative Commons licences, their combinations and their versions.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENCE_TYPES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("2.0", "3.0", "4.0")
# Aliases used in notices for the remaining licences.
OTHER_TITLES = {
    "0BSD": ("Zero-Clause BSD",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}


def _build_licence_titles() -> dict[str, tuple[str, ...]]:
    titles = dict(OTHER_TITLES)
    for name, title, version in GNU_LICENCES:
        short_title = f"{name.partition('-')[0]} v{version}"
        aliases = (
            name,
            short_title,
            f"GNU {short_title}",
            f"{title}, version {version}",
            f"{title} v{name.partition('-')[2]}",
        )
        titles[f"{name}-only"] = aliases
        titles[f"{name}-or-later"] = tuple(f"{alias} or later" for alias in aliases)
    for cc_type in CC_LICENCE_TYPES:
        full_title = "Creative Commons " + "-".join(
            CC_ELEMENTS[element] for element in cc_type.split("-")
        )
        for version in CC_VERSIONS:
            titles[f"CC-{cc_type}-{version}"] = (
                f"{full_title} {version}",
                f"{full_title} {version} International",
            )
    return titles


def get_known_licence_texts() -> list[tuple[str, str]]:
    """Return (licence name, text) pairs for all built-in licence texts, headers and notices."""
    texts = [
        ("MIT", MIT),
        ("BSD-2-Clause", f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{BSD_CONDITIONS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"),
        ("ISC", f"{ISC_GRANT}, {ISC_CONDITION}.\n\n{ISC_DISCLAIMER}"),
        ("0BSD", f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}"),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MOZILLA_HEADER),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    for name, title, version in GNU_LICENCES:
        for work in ("program", "library"):
            texts.append(
                (
                    f"{name}-or-later",
                    GNU_HEADER.format(work=work, title=title, version=version),
                )
            )
    for name, titles in _build_licence_titles().items():
        texts.append((name, f"SPDX-License-Identifier: {name}"))
        texts += [
            (name, f"Licensed under {title}{suffix}")
            for title in (name, *titles)
            for suffix in ("", " License")
        ]
    return texts
