"""Standard license texts and notice templates, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license or license notice."""

    license: str
    text: str


# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons license abbreviations and their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU
    {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Grant clauses from the license texts and their standard headers.
GRANTS = {
    "AGPL-3.0-or-later": GNU_GRANT.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": f"""{BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-2.0-or-later": GNU_GRANT.format("General", 2),
    "GPL-3.0-or-later": GNU_GRANT.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1-or-later": GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0-or-later": GNU_GRANT.format("Lesser General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        Template(spdx_id, f"Licensed under {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(f"CC-{short_name}-{version}", f"Licensed under {name} {version}")
        for short_name, full_name in CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"a Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
    *(Template(spdx_id, text) for spdx_id, text in GRANTS.items()),
)

# Keyword prefilter: every template contains one of these cues, so only nearby text is scanned.
CUE_PATTERN = "licen[cs]e|copyright|rights\\s+reserved|permission|public\\s+domain|commons|cc[ -]by|cc0"

# Adding, removing or changing any of these words, or a version number, changes the license.
DECISIVE_WORDS = frozenset("""
    affero apache attribution bsd cc cc0 commercial except gnu isc later lesser mit mozilla nc nd
    never no noderivatives non noncommercial not only sa sharealike without
    """.split())
