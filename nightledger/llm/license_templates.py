"""Templates for common license texts and notices, written in the markup that ``templates`` compiles."""

from dataclasses import dataclass

# Evidence scores: how strongly a match indicates that the license applies to the text.
MENTION, NOTICE, FULL_TEXT = 0.4, 0.8, 1.0


@dataclass(frozen=True)
class LicenseTemplate:
    name: str
    label: str
    evidence: float
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _wildcard(name: str, max_words: int) -> str:
    return f'<<var;name="{name}";words="{max_words}">>'


# Name-only mentions of three license families.
BASE_TEMPLATES = (
    LicenseTemplate("mit name", "mit", MENTION, "MIT License"),
    LicenseTemplate("apache name", "apache", MENTION, "Apache License"),
    LicenseTemplate("gpl name", "gpl", MENTION, "General Public License"),
)

# The full published text of each license.
_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of {_wildcard("work", 12)} to deal in the
{_wildcard("work", 2)} without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the {_wildcard("work", 2)}, and to permit persons to whom the
{_wildcard("work", 3)} furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions
of the {_wildcard("work", 5)} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{_wildcard("holder", 12)} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_wildcard("work", 2)} OR THE USE OR OTHER DEALINGS IN THE
{_wildcard("work", 1)}
"""
_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND {_wildcard("holder", 12)} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_wildcard("holder", 12)} BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {_wildcard("bullet", 1)} Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. {_wildcard("bullet", 1)} Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_wildcard("bullet", 1)} Neither the name of {_wildcard("holder", 12)} nor the names of {_wildcard("whose", 3)} contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_wildcard("holder", 12)} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL {_wildcard("holder", 12)} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
_FULL_TEXTS = {
    "mit": _MIT,
    "isc": _ISC,
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
}

_GNU_VERSION = f"{_optional('as published by the Free Software Foundation')} {_optional('either')} version"
# Creative Commons license codes and their full names.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Short notices that declare a work's license.
_NOTICES = {
    "mit": f"under the {_optional('terms of the')} MIT License",
    "apache-2.0": f"Apache License, {_optional('Version')} 2.0",
    "gpl-2.0": f"GNU General Public License {_GNU_VERSION} 2",
    "gpl-3.0": f"GNU General Public License {_GNU_VERSION} 3",
    "lgpl-2.1": f"GNU Lesser General Public License {_GNU_VERSION} 2.1",
    "lgpl-3.0": f"GNU Lesser General Public License {_GNU_VERSION} 3",
    "agpl-3.0": f"GNU Affero General Public License {_GNU_VERSION} 3",
    "mpl-2.0": f"Mozilla Public License, {_wildcard('version', 1)} 2.0",
    "unlicense": "free and unencumbered software released into the public domain",
    "cc0-1.0": "CC0 1.0",
    "all-rights-reserved": "All rights reserved",
    **{f"cc-{code}-4.0": f"CC {code} 4.0" for code in _CREATIVE_COMMONS_TERMS},
}

DEFAULT_TEMPLATES = (
    *BASE_TEMPLATES,
    *(
        LicenseTemplate(f"{label} text", label, FULL_TEXT, markup)
        for label, markup in _FULL_TEXTS.items()
    ),
    *(
        LicenseTemplate(f"{label} notice", label, NOTICE, markup)
        for label, markup in _NOTICES.items()
    ),
    *(
        LicenseTemplate(
            f"cc-{code}-4.0 title",
            f"cc-{code}-4.0",
            NOTICE,
            f"Creative Commons {title} 4.0",
        )
        for code, title in _CREATIVE_COMMONS_TERMS.items()
    ),
)
