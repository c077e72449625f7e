"""Templates for the texts, standard notices and names of common licences, written in ``token_automata`` markup."""

import re
from typing import NamedTuple

_SPDX_TAG_PATTERN = re.compile(
    r'<<(beginOptional|endOptional|var)((?:"[^"]*"|[^">])*)>>'
)


class Template(NamedTuple):
    """A licence ``label``, the ``form`` of the mention (text, notice, tag, name or phrase), and the markup to match."""

    label: str
    form: str
    markup: str

    @classmethod
    def from_spdx(cls, label: str, template: str) -> "Template":
        """Build a full-text template from an SPDX License List template file.

        Variables whose pattern lists literal alternatives become a choice between them. All others become wildcards.
        """

        def tag_to_markup(tag: str, attributes: str) -> str:
            if tag != "var":
                return "[" if tag == "beginOptional" else "]"
            alternatives = re.search(r'match="([\w ,|-]*)"', attributes)
            return f"{{{alternatives[1]}}}" if alternatives else "<variable>"

        parts = _SPDX_TAG_PATTERN.split(template)
        literals = [re.sub(r"[][{}|<>^]", " ", text) for text in parts[::3]]
        converted_tags = [*map(tag_to_markup, parts[1::3], parts[2::3]), ""]
        return cls(
            label,
            "text",
            " ".join(map("".join, zip(literals, converted_tags, strict=True))),
        )


# Three phrases that a scan always reports, regardless of the surrounding text.
BASE_PHRASES = (
    Template("mit", "phrase", "under the MIT license"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
)

# Full texts of the short licences.
_MIT = """[[The] MIT License [MIT]] [Copyright <holder>]
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [or] associated
documentation files (the "{Software|Materials}"), to deal in the {Software|Materials} without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, {sublicense|sub-license}, and/or sell
copies of the {Software|Materials}, and to permit persons to whom the {Software is|Materials are} furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice [(including the next
paragraph)] shall be included in all copies or substantial portions of the {Software|Materials}.
THE {SOFTWARE IS|MATERIALS ARE} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {NONINFRINGEMENT|NON-INFRINGEMENT}.
IN NO EVENT SHALL <holder> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {SOFTWARE|MATERIALS} OR THE USE OR OTHER DEALINGS IN THE
{SOFTWARE|MATERIALS}."""

_BSD_CONDITIONS = """[Copyright <holder>] [All rights reserved.]
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <bullet:1> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <bullet:1> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_ADVERTISING = """<bullet:1> All advertising materials mentioning features or use of this software must display the
following {acknowledgement|acknowledgment}: This product includes software developed by <holder>"""
_BSD_ENDORSEMENT = """<bullet:1> {Neither the {name|names} of <holder> nor the names of {its|their} contributors may
| The {name|names} of <holder> may not} be used to endorse or promote products derived from this software without
specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED [BY <holder>] "AS IS" AND ANY {EXPRESS|EXPRESSED} OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <holder> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC = """[ISC License] [Copyright <holder>]
Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <holder> {DISCLAIMS|DISCLAIM} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <holder> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ZLIB = """[zlib License] [Copyright <holder>]
This software is provided 'as-is', without any express or implied warranty. In no event will <holder> be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
<bullet:1> The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an {acknowledgment|acknowledgement} in the product documentation would
be appreciated but is not required. <bullet:1> Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. <bullet:1> This notice may not be removed or altered from any source
distribution."""

# Standard header notices of the long licences.
_APACHE_NOTICE = """[Copyright <holder>] [All rights reserved.]
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this {file|work|software} except in
compliance with the License. You may obtain a copy of the License at <address> Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. [See the License for the specific language governing permissions and
limitations under the License.]"""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, {v.|version} 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at <address>"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

_LICENSE_WORD = "{license|licence}"
# GNU licence variants with their versions, and Creative Commons licence elements, keyed by abbreviation.
_GNU_VARIANTS = {
    "gpl": ("", "2", "3"),
    "lgpl": ("{Lesser|Library}", "2", "2.1", "3"),
    "agpl": ("Affero", "3"),
}
_CC_ELEMENTS = {
    "by": "Attribution",
    "nc": "{NonCommercial|Non-Commercial}",
    "sa": "{ShareAlike|Share-Alike}",
    "nd": "{NoDerivatives|NoDerivs|No Derivatives|No Derivative Works}",
}
# SPDX identifiers of the remaining licences.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "bsd-4-clause": "BSD-4-Clause",
    "isc": "ISC",
    "zlib": "Zlib",
    "mpl-2": "MPL-2.0",
    "cc0": "CC0-1.0",
    "unlicense": "Unlicense",
}

# Phrases that negate the licence mention that follows them.
NEGATION_TEMPLATE = """{not|never|no longer} [be|been] {licensed|released|distributed|published|available|covered|placed|dedicated}
{under|by|in|into|to} [the terms of] [the|a]"""

# Reuse terms, from least to most restrictive, each mapped to a regex that matches its licence labels.
LABEL_PATTERN_BY_TERMS = {
    "public-domain": "public-domain|cc0|unlicense",
    "permissive": "mit|apache-2|bsd-.*|isc|zlib|cc-by",
    "share-alike": "[al]?gpl.*|mpl-2|cc-by-sa",
    "no-derivatives": "cc-by-nd",
    "non-commercial": "cc-by-nc.*",
}
ALL_RIGHTS_RESERVED = "all-rights-reserved"


def _version_markup(number: str) -> str:
    return f"{{version {number}|v {number}|v{number}}}"


def _build_spdx_template(label: str, identifier: str) -> Template:
    """The identifier at any place of an expression, such as ``MIT AND (Apache-2.0 OR GPL-3.0-only)``."""
    return Template(
        label, "tag", f"SPDX-License-Identifier: [<others> {{AND|OR}}] ^ {identifier}"
    )


def _build_gnu_templates(
    abbreviation: str, variant: str, *versions: str
) -> list[Template]:
    name = f"GNU {variant} General Public {_LICENSE_WORD}"
    templates = [Template(abbreviation, "name", f"{{{name}|GNU {abbreviation}}}")]
    for number in versions:
        label = f"{abbreviation}-{number}"
        version = _version_markup(number)
        notice = f"""is free software: you can redistribute it and/or modify it under the terms of the {name}
            {{as published by the Free Software Foundation, [either] {version} [of the {_LICENSE_WORD}]
            | {version} as published by the Free Software Foundation}} [or (at your option) any later version]"""
        name_markup = f"{{{name} [{abbreviation}] {version}|[GNU] {abbreviation} {version}|{abbreviation}v{number}}}"
        templates += [
            Template(label, "notice", notice),
            Template(label, "name", name_markup),
            _build_spdx_template(label, label),
        ]
    return templates


def _build_cc_templates(terms: str) -> list[Template]:
    label = f"cc-{terms}"
    full_name = " ".join(_CC_ELEMENTS[term] for term in terms.split("-"))
    version = "{1.0|2.0|2.5|3.0|4.0}"
    # Require a version or the word "license", since a bare "cc by" could just as well refer to an e-mail.
    short_name = (
        f"CC BY {{{version}|{_LICENSE_WORD}}}"
        if terms == "by"
        else f"CC {terms} [{version}]"
    )
    name_markup = f"{{{short_name}|Creative Commons {full_name} [{version}]|creativecommons.org/licenses/{terms}/{version}}}"
    return [
        Template(label, "name", name_markup),
        _build_spdx_template(label, f"{label} {version}"),
    ]


TEMPLATES = (
    *BASE_PHRASES,
    Template("mit", "text", _MIT),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template(
        "bsd-4-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("isc", "text", _ISC),
    Template("zlib", "text", _ZLIB),
    Template("apache-2", "notice", _APACHE_NOTICE),
    Template("mpl-2", "notice", _MOZILLA_NOTICE),
    Template("unlicense", "notice", _UNLICENSE_NOTICE),
    Template(
        "public-domain",
        "notice",
        "{released|dedicated|placed} {in|into|to} the public domain",
    ),
    Template(
        ALL_RIGHTS_RESERVED,
        "notice",
        "{All rights reserved|Tous droits réservés|Alle Rechte vorbehalten|Todos los derechos reservados}",
    ),
    Template(
        "mit",
        "name",
        f"{{licensed|released|distributed|available}} under [the terms of] [the] MIT [{_LICENSE_WORD}]",
    ),
    Template(
        "apache-2",
        "name",
        f"Apache [Software] {{{_LICENSE_WORD} {{{_version_markup('2')} [0]|2.0}}|2.0 {_LICENSE_WORD}}}",
    ),
    Template(
        "bsd-2-clause",
        "name",
        f"{{BSD 2-Clause|2-Clause BSD|Simplified BSD}} {_LICENSE_WORD}",
    ),
    Template(
        "bsd-3-clause",
        "name",
        f"{{BSD 3-Clause|3-Clause BSD|{{New|Modified|Revised}} BSD}} {_LICENSE_WORD}",
    ),
    Template("isc", "name", f"under the ISC {_LICENSE_WORD}"),
    Template(
        "mpl-2",
        "name",
        f"Mozilla Public {_LICENSE_WORD} {{{_version_markup('2')}|2.0}}",
    ),
    Template(
        "cc0",
        "name",
        "{CC0 1.0|under [the] CC0|Creative Commons Zero|creativecommons.org/publicdomain/zero}",
    ),
    *(
        _build_spdx_template(label, identifier)
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
    *(
        template
        for abbreviation, details in _GNU_VARIANTS.items()
        for template in _build_gnu_templates(abbreviation, *details)
    ),
    *(
        template
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for template in _build_cc_templates(terms)
    ),
)
