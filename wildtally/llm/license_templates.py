"""Default templates for license scanning: common one-line notices and standard license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a ``license``. A match must include the ``key_words`` that distinguish it from similar ones."""

    license: str
    text: str
    key_words: str = ""


# Common opening phrases of license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "This work is licensed under",
    "Released under",
    "Distributed under",
)

# Each entry is (SPDX identifier, license name as written in notices, distinguishing keywords).
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)

# Published texts of short licenses, and the standard file headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""
_GNU_VARIANTS = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx, f"{prefix} {name}", keywords)
        for spdx, name, keywords in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("MIT", _MIT, "sublicense"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse promote"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla 2"),
    *(
        LicenseTemplate(
            spdx, _GNU.format(kind=variant, version=version), f"{variant} {version}"
        )
        for spdx, variant, version in _GNU_VARIANTS
    ),
)
