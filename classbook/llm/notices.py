"""License notices, as their publishers word them or as they are usually shortened.

List numbers and postal addresses are left out, since they differ from copy to copy.
"""

from __future__ import annotations

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_REST = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met")
_BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_BSD_REST = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_APACHE = "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
_APACHE_REST = (
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
    "express or implied. See the License for the specific language governing permissions and limitations under the License.")


def _gnu(name: str, version: str) -> list[str]:
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    later = (f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.")
    return [
        f"This work is licensed under the GNU {name}, version {version}.", later,
        f"{terms} version {version} as published by the Free Software Foundation.",
        f"{later} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You "
        f"should have received a copy of the GNU {name} along with this program."]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    notices = {}
    for version, kind in (("4.0", "International "), ("3.0", "Unported "), ("2.5", "Generic "), ("2.0", "Generic "), ("1.0", "Generic ")):
        for more in ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
            name = "-".join(("BY", *more))
            long = "-".join(("Attribution", *(parts[m] if version == "4.0" else parts[m].replace("Derivatives", "Derivs") for m in more)))
            notices[f"CC-{name}-{version}"] = [
                f"Licensed under CC {name} {version}.",
                f"This work is licensed under a Creative Commons {long} {version} {kind}License."]
    return notices


NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE,
                   f"Licensed under the Apache License, Version 2.0 (the \"License\"); {_APACHE}{_APACHE_REST}"],
    "MIT": ["Released under the MIT License.", _MIT, _MIT + _MIT_REST],
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    **_creative_commons(),
    "BSD": [_BSD, _BSD + _BSD_CONDITIONS + _BSD_REST, _BSD + _BSD_CONDITIONS + _BSD_NAMES + _BSD_REST],
}

#: Words that tell a license from its relatives; a notice that has one is found only where the text has it too.
TELLING = "NC NonCommercial SA ShareAlike ND NoDerivatives NoDerivs Lesser Affero 1 2 3 4 5"
