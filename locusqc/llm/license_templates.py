"""Notices and full texts of common licences, each with the words that tell it from its neighbours."""

from __future__ import annotations

import pkgutil
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str
    needed: str = ""  # words that a notice must have, whatever its coverage


_LEADS = ("under", "Licensed under", "Licensed under the", "Released under the", "This work is licensed under the")
#: Words of a title that can be left out or written in another way.
_LOOSE = {"license", "version", "clause", "international", "the", "v"}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-ND": "Attribution NoDerivatives",
    "BY-NC": "Attribution NonCommercial", "BY-NC-SA": "Attribution NonCommercial ShareAlike",
    "BY-NC-ND": "Attribution NonCommercial NoDerivatives",
}
_GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")), "AGPL": ("Affero General Public License", ("3.0",)),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")), "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}
_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_MIT_CONDITION = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_MIT_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
#: Licences whose whole text is in the folder license_texts.
_FILES = (
    "Apache-2.0", "Artistic-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1",
    "LGPL-3.0", "MPL-1.1", "MPL-2.0", "Unlicense",
)


def _titles() -> list[tuple[str, str]]:
    """(licence, title as it stands in a notice). A title without a version gives the family alone."""
    found = [
        ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("Unlicense", "Unlicense"), ("Zlib", "zlib License"),
        ("BSL-1.0", "Boost Software License 1.0"), ("BSL-1.0", "Boost Software License, Version 1.0"), ("Artistic", "Artistic License"),
        ("Artistic-2.0", "Artistic License 2.0"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0"),
    ]
    for n, word in (("2", "two"), ("3", "three"), ("4", "four")):
        found += [(f"BSD-{n}-Clause", t) for t in (f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word}-clause BSD License")]
    for name, title, versions in (
        ("Apache", "Apache License", ("1.0", "1.1", "2.0")), ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
        ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ):
        found.append((name, title))
        for v in versions:
            found += [(f"{name}-{v}", t) for t in (f"{title}, Version {v}", f"{title} {v}", f"{title} v{v}", f"{name} {v}")]
    for name, (title, versions) in _GNU.items():
        found += [(name, f"GNU {title}"), (name, f"GNU {name}"), (name, name)]
        for v in versions:
            for short in {v, v.removesuffix(".0")}:
                forms = (f"GNU {title}, version {short}", f"GNU {title} v{short}", f"GNU {name} v{short}", f"{name}v{short}", f"{name} {short}")
                found += [(f"{name}-{v}", t) for t in forms]
    for code, title in _CREATIVE_COMMONS.items():
        found += [(f"CC-{code}", f"CC {code}"), (f"CC-{code}", f"Creative Commons {title} License")]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{code}-{v}", f"CC {code} {v}"), (f"CC-{code}-{v}", f"Creative Commons {title} {v} International License")]
    return found


def common_templates() -> list[Template]:
    """The templates of all known licences; of equally good ones the first counts."""
    found = []
    for name, title in _titles():
        needed = " ".join(w for w in title.replace("-", " ").replace(",", " ").split() if w.lower() not in _LOOSE)
        found += [Template(name, f"{lead} {title}", needed) for lead in _LEADS]
    for name in dict.fromkeys(name for name, _ in _titles()):
        found.append(Template(name, f"SPDX-License-Identifier: {name}", name))
    for name, (title, versions) in _GNU.items():
        for v in versions if name != "GFDL" else ():
            short = v.removesuffix(".0")
            found.append(Template(
                f"{name}-{v}",
                f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software "
                f"Foundation, either version {short} of the License, or (at your option) any later version",
                f"GNU {title} {short}",
            ))
    for v in ("1.1", "2.0"):
        found.append(Template(f"MPL-{v}", f"subject to the terms of the Mozilla Public License, v. {v}", f"Mozilla {v}"))
    found += [
        Template("reserved", "All rights reserved."),
        Template("MIT-text", _GRANT),
        Template("MIT-text", _GRANT + _MIT_CONDITION + _MIT_WARRANTY, "substantial portions"),
        Template("MIT-0-text", _GRANT + ", and to permit persons to whom the Software is furnished to do so." + _MIT_WARRANTY),
        Template("BSD-2-Clause-text", _BSD_CONDITIONS + _BSD_WARRANTY),
        Template("BSD-3-Clause-text", _BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY, "endorse"),
        Template("ISC-text", _ISC_GRANT + _ISC_CONDITION + _ISC_WARRANTY, "appear"),
        Template("0BSD-text", _ISC_GRANT + "." + _ISC_WARRANTY),
    ]
    for name in _FILES:
        text = pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()
        found.append(Template(f"{name}-text", text))
        if name == "GPL-3.0":  # the Affero licence is the same text but for its name and one section
            for public in ("General Public License", "GENERAL PUBLIC LICENSE"):
                text = text.replace(f"GNU {public}", f"GNU Affero {public}")
            found.append(Template("AGPL-3.0-text", text, "Affero"))
    return found
