"""Texts by which works name their licence: full texts, file headers and short forms.

Names are SPDX identifiers. GPL and LGPL alone stand for notices that give no version.
Some close relatives are among them only so that their notices do not pass for others.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

#: How a sentence names each licence after words such as "licensed under".
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the GNU AGPL v3", "the AGPLv3", "the AGPL-3.0 license", "AGPL-3.0"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["the 2-Clause BSD License", "the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the 3-Clause BSD License", "the BSD 3-Clause License", "the New BSD License", "the Modified BSD License", "BSD-3-Clause"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "version 2 of the GNU General Public License", "the GNU GPL v2", "the GPL v2", "the GPLv2", "GPLv2", "the GPL-2.0 license", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "version 3 of the GNU General Public License", "the GNU GPL v3", "the GPL v3", "the GPLv3", "GPLv3", "the GPL-3.0 license", "GPL-3.0"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the GNU LGPL v2.1", "the LGPL v2.1", "the LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the GNU LGPL v3", "the LGPL v3", "the LGPLv3", "LGPL-3.0"],
    "MIT": ["the MIT License", "an MIT license", "MIT License", "the terms of the MIT License", "MIT"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1", "the Mozilla Public License 1.1", "the MPL 1.1", "MPL-1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0", "MPL-2.0"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES |= {
    f"CC-{short}-4.0": [
        f"CC {short} 4.0", f"the CC {short} 4.0 license", f"a Creative Commons {long} 4.0 International License",
        f"the Creative Commons {long} 4.0 International License", f"Creative Commons {long} 4.0",
    ]
    for short, long in CREATIVE_COMMONS.items()
}
LEADS = [f"{verb} under{terms}" for verb in ("licensed", "released", "distributed", "available", "published", "provided") for terms in ("", " the terms of")]

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
    "{version} This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details. {copy}"
)
GNU_VERSIONS = [
    "as published by the Free Software Foundation, either version {0} of the License, or (at your option) any later version.",
    "version {0} as published by the Free Software Foundation.",
]
GNU_COPIES = [
    "",
    "You should have received a copy of the GNU {kind} Public License along with this {work}. If not, see <https://www.gnu.org/licenses/>.",
    "You should have received a copy of the GNU {kind} Public License along with this {work}; if not, write to the Free Software "
    "Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
GNU_LICENSES = [
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
]
HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]


def full_texts() -> list[tuple[str, str]]:
    folder = files("aerolake.llm") / "license_texts"
    return [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in folder.iterdir() if x.name.endswith(".txt")]


def file_headers() -> list[tuple[str, str]]:
    gnu = [
        (name, GNU_HEADER.format(work=work, kind=kind, version=version.format(number), copy=copy.format(work=work, kind=kind)))
        for (name, kind, number), work, version, copy in product(GNU_LICENSES, ("program", "library", "software"), GNU_VERSIONS, GNU_COPIES)
    ]
    return HEADERS + gnu


def short_forms() -> list[tuple[str, str]]:
    named = [(name, f"{lead} {form}") for name, forms in NAMES.items() for form in forms for lead in LEADS]
    endings = {name: ["", "-only", "-or-later"] if "GPL-" in name else [""] for name in NAMES if name not in ("GPL", "LGPL")}
    return named + [(name, f"SPDX-License-Identifier: {name}{end}") for name, ends in endings.items() for end in ends]


def license_templates() -> list[tuple[str, str]]:
    """(licence, text) of every template."""
    return full_texts() + file_headers() + short_forms()
