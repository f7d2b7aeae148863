"""Default templates for license detection: the names and standard notices of common licenses."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"
SPDX_TAG = "SPDX-License-Identifier:"

# Optional conditions and versions of the Creative Commons Attribution licenses.
CC_CONDITIONS = {
    "": "",
    "-NC": "-NonCommercial",
    "-NC-ND": "-NonCommercial-NoDerivatives",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-ND": "-NoDerivatives",
    "-SA": "-ShareAlike",
}
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# License names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-1.1": ("Apache Software License, Version 1.1",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License",),
    **{
        f"CC-BY{id_suffix}-{version}": (
            f"CC BY{id_suffix} {version}",
            f"Creative Commons Attribution{name_suffix} {version} {jurisdiction} License",
        )
        for id_suffix, name_suffix in CC_CONDITIONS.items()
        for version, jurisdiction in CC_VERSIONS.items()
    },
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-1.0": ("Eclipse Public License, version 1.0",),
    "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}

# Qualifiers that distinguish licenses within a family, matched against lowercased text.
QUALIFIER_PATTERNS = (
    r"\bby[- ]nc\b|non-? ?commercial",
    r"\b(by|nc)[- ]nd\b|no-? ?deriv",
    r"\b(by|nc)[- ]sa\b|share-? ?alike",
    r"(lesser|library)\W+general|lgpl",
    r"affero|agpl",
    r"advertising\W+materials",
)

# A version is a single digit after "version" or "v" or before "clause", or a number such as "2.1".
VERSION_PATTERN = (
    r"(?<![\d.])(?:\d\.\d|(?<=version\W{1,9}|v\W{0,2})\d|\d(?=.clause))(?!\.?\d)"
)

# Format strings for one-line notices, filled in with a license name.
PHRASES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
)

# Standard headers and grants, as published with each license.
GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""
BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} This software is provided by the copyright holders and contributors
    "as is" and any express or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
    shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however
    caused and on any theory of liability, whether in contract, strict liability, or tort (including
    negligence or otherwise) arising in any way out of the use of this software, even if advised of
    the possibility of such damage.
"""
BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
BSD_ADVERTISING_CLAUSE = """
    All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder.
"""
GFDL_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
    Free Documentation License, Version {} or any later version published by the Free Software
    Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.
"""
NOTICES = {
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.
    """,
    "BSD-2-Clause": BSD_GRANT.format(""),
    "BSD-3-Clause": BSD_GRANT.format(BSD_THIRD_CLAUSE),
    "BSD-4-Clause": BSD_GRANT.format(
        BSD_ADVERTISING_CLAUSE.rstrip() + BSD_THIRD_CLAUSE
    ),
    "GFDL-1.2": GFDL_HEADER.format("1.2"),
    "GFDL-1.3": GFDL_HEADER.format("1.3"),
    "GPL-1.0": GNU_HEADER.format("General", "1"),
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "LGPL-2.0": GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "MPL-1.1": """
        The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at http://www.mozilla.org/MPL/
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *NOTICES.items(),
    *((spdx, f"{SPDX_TAG} {spdx}") for spdx in LICENSE_NAMES),
    *(
        (spdx, phrase.format(name))
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
        for phrase in PHRASES
    ),
)
