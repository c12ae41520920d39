"""Licence notices and texts that scans look for: identifier and wording.

Numbers in them are versions, so the numbering of conditions is left out.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written
permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and
limitations under the License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0
"""

_GNU = (("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
        ("LGPL-2.0", "Library General Public", "2"), ("LGPL-2.1", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3"))

_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                ("4.0", "International"))


def _cc_name(name: str, version: str) -> str:
    """Versions before 4.0 say NoDerivs."""
    return name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")


# Names and versions; a text must have those of a template.
NAMES = "mit isc bsd apache gnu mozilla 0 1 2 3 4 5"
# Pairs of words that tell variants of a licence apart; a text must have those of a template only.
VARIANTS = (
    "gnu general", "gnu library", "gnu lesser", "gnu affero", "gnu free",
    "attribution noncommercial", "attribution non", "attribution sharealike", "attribution share",
    "attribution noderivatives", "attribution noderivs", "attribution no",
    "noncommercial sharealike", "noncommercial share", "noncommercial noderivatives",
    "noncommercial noderivs", "noncommercial no", "by nc", "by sa", "by nd", "nc sa", "nc nd")

TEMPLATES = (
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", _MPL_HEADER),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("GFDL-1.3", "This work is licensed under the GNU Free Documentation License, version 1.3."),
    *((name, _GNU_HEADER.format(kind, version)) for name, kind, version in _GNU),
    *((name, f"This work is licensed under the GNU {kind} License, version {version}.")
      for name, kind, version in _GNU),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.")
      for short, _ in _CREATIVE_COMMONS for version, _ in _CC_VERSIONS),
    *((f"CC-{short}-{version}", "This work is licensed under a Creative Commons "
       f"{_cc_name(name, version)} {version} {scope} License.")
      for short, name in _CREATIVE_COMMONS for version, scope in _CC_VERSIONS),
)
