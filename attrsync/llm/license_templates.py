"""Default license notice templates, as pairs of SPDX identifier and notice text."""

from __future__ import annotations

# Names used for each license in short notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL 2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_LICENSE_NAMES |= {
    f"CC-{variant}-{version}": [
        f"CC {variant} {version}",
        f"a Creative Commons {'-'.join(map(_CC_CONDITIONS.get, variant.split('-')))} {version}",
    ]
    for variant in _CC_VARIANTS
    for version in ("3.0", "4.0")
}

# Grant clauses from the standard license headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_HEADER = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_HEADERS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "BSD-2-Clause": _BSD_HEADER,
    "BSD-3-Clause": f"{_BSD_HEADER} Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        (spdx_id, f"Licensed under {alias}")
        for spdx_id, aliases in _LICENSE_NAMES.items()
        for alias in aliases
    ),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in (*_LICENSE_NAMES, "Unlicense")
    ),
    *_HEADERS.items(),
)

# Keyword stems. Every notice contains at least one of these every few lines.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "public domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Adding or removing one of these words changes which license is meant or what it grants, as do version numbers.
DISTINGUISHING_WORDS = frozenset(
    "mit isc apache bsd mozilla eclipse gpl lgpl agpl gfdl mpl epl unlicense general lesser affero documentation spdx "
    "cc nc nd sa attribution noncommercial noderivatives sharealike commercial free sell modify reserved "
    "no non not never nor neither except only without".split()
)
NEGATIONS = frozenset("no not never t".split())

# Map spelling variants and synonyms to a canonical form.
WORD_NORMALIZATIONS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "v": "version",
    "gplv": "gpl",
    "noderivs": "noderivatives",
}
