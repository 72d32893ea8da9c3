"""Default licence templates for licence scanning. Licences are named by their SPDX identifiers.

Related licences have nearly identical text, so each template wraps its distinguishing phrases, such as the version, in
double square brackets. A passage must contain these *required phrases* to match.
"""

import re

# Not a licence, but the standard notice that none is granted.
ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

CUE_MARKER_PATTERN = r"\[\[([^\]]+)\]\]"

# Common prefixes of a licence name in a one-line notice. Requiring "under" excludes text that only mentions a licence.
_NOTICE_PREFIXES = (
    "Licensed [[under]]",
    "Released [[under]]",
    "Distributed [[under]] the terms of",
    "This work is licensed [[under]]",
    "This project is licensed [[under]]",
    "Text is available [[under]]",
)

# Tag formats that declare a licence identifier in file headers and metadata.
_TAGS = ("SPDX-License-[[Identifier: {}]]", "[[License: {}]]")

# Creative Commons licence conditions by code, and the versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# GNU licences as (abbreviation, version, name, date in the title).
_GNU_LICENSES = (
    ("AGPL", "3.0", "[[GNU Affero]] General Public License", "19 November [[2007]]"),
    ("GFDL", "1.1", "GNU [[Free Documentation]] License", "March [[2000]]"),
    ("GFDL", "1.2", "GNU [[Free Documentation]] License", "November [[2002]]"),
    ("GFDL", "1.3", "GNU [[Free Documentation]] License", "3 November [[2008]]"),
    ("GPL", "1.0", "[[GNU General]] Public License", "February [[1989]]"),
    ("GPL", "2.0", "[[GNU General]] Public License", "June [[1991]]"),
    ("GPL", "3.0", "[[GNU General]] Public License", "29 June [[2007]]"),
    ("LGPL", "2.0", "[[GNU Library]] General Public License", "June [[1991]]"),
    ("LGPL", "2.1", "[[GNU Lesser]] General Public License", "February [[1999]]"),
    ("LGPL", "3.0", "[[GNU Lesser]] General Public License", "29 June [[2007]]"),
)

# Names used in notices for the remaining licences.
_LICENSE_NAMES = {
    "Apache-1.1": ("the [[Apache]] License, Version [[1.1]]",),
    "Apache-2.0": (
        "the [[Apache]] License, Version [[2.0]]",
        "the [[Apache 2.0]] license",
    ),
    "Artistic-2.0": ("the [[Artistic]] License [[2.0]]",),
    "BSD-2-Clause": (
        "the [[BSD]] [[2-Clause]] License",
        "the [[Simplified BSD]] License",
    ),
    "BSD-3-Clause": ("the [[BSD]] [[3-Clause]] License", "the [[New BSD]] License"),
    "BSL-1.0": ("the [[Boost]] Software License, Version [[1.0]]",),
    "CC0-1.0": ("[[CC0]] 1.0", "the [[CC0]] 1.0 Universal Public Domain Dedication"),
    "EPL-1.0": ("the [[Eclipse]] Public License [[1.0]]",),
    "EPL-2.0": ("the [[Eclipse]] Public License [[2.0]]",),
    "ISC": ("the [[ISC]] License",),
    "MIT": ("the [[MIT]] License",),
    "MPL-1.1": ("the [[Mozilla]] Public License, version [[1.1]]",),
    "MPL-2.0": ("the [[Mozilla]] Public License, version [[2.0]]",),
}

# Standard headers, grant clauses and titles, as published. These excerpts are used to identify full licence texts.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {}
as published by the Free Software Foundation, either [[version {}]] of the License, or (at your option)
any later version."""

_GNU_DOCUMENT_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
{}, [[Version {}]] or any later version published by the Free Software Foundation."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_LICENSE_TEXTS = (
    ("Apache-1.1", "The [[Apache Software]] License, Version [[1.1]]"),
    ("Apache-2.0", "[[Apache]] License Version [[2.0]], January [[2004]]"),
    (
        "Apache-2.0",
        """Licensed under the [[Apache]] License, [[Version 2.0]] (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    (
        "Artistic-1.0-Perl",
        """The "[[Artistic]] License" Preamble The intent of this document is to state the conditions under which a
        Package may be copied""",
    ),
    ("BSD-2-Clause", _BSD_CLAUSES),
    (
        "BSD-3-Clause",
        f"""{_BSD_CLAUSES}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse]] or
        promote products derived from this software without specific prior written permission.""",
    ),
    ("BSL-1.0", "[[Boost]] Software License - Version [[1.0]] - August 17th, [[2003]]"),
    ("CC0-1.0", "Creative Commons [[Legal Code CC0]] 1.0 Universal"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("MIT", "The [[MIT License (MIT)]]"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    ("MPL-1.1", "[[MOZILLA]] PUBLIC LICENSE [[Version 1.1]] 1. [[Definitions]]."),
    (
        "MPL-1.1",
        """The contents of this file are subject to the [[Mozilla]] Public License [[Version 1.1]] (the "License"); you
        may not use this file except in compliance with the License.""",
    ),
    ("MPL-2.0", "[[Mozilla]] Public License [[Version 2.0]] 1. [[Definitions]]"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the [[Mozilla]] Public License, [[v. 2.0]]. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "Unlicense",
        "This is free and [[unencumbered]] software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def strip_cue_markers(template: str) -> str:
    """Remove the double square brackets from a template to recover the published text."""
    return re.sub(CUE_MARKER_PATTERN, r"\1", template)


def _build_standard_templates() -> tuple[tuple[str, str], ...]:
    templates = list(_LICENSE_TEXTS)
    names = [
        (spdx_id, name)
        for spdx_id, aliases in _LICENSE_NAMES.items()
        for name in aliases
    ]
    for abbreviation, version, name, date in _GNU_LICENSES:
        spdx_id, number = f"{abbreviation}-{version}", version.removesuffix(".0")
        header = _GNU_DOCUMENT_HEADER if abbreviation == "GFDL" else _GNU_HEADER
        templates += [
            (spdx_id, header.format(name, number)),
            (spdx_id, f"{name} [[Version {number}]], {date}"),
        ]
        names += [
            (spdx_id, f"the {name}, version [[{number}]]"),
            (spdx_id, f"the GNU [[{abbreviation}v{number}]]"),
        ]
    for code, conditions in _CC_CONDITIONS.items():
        for version, scope in _CC_VERSIONS.items():
            spdx_id = f"CC-{code}-{version}"
            title = (
                conditions
                if version == "4.0"
                else conditions.replace("NoDerivatives", "NoDerivs")
            )
            names.append((spdx_id, f"[[CC {code} {version}]]"))
            names.append(
                (spdx_id, f"a Creative Commons [[{title} {version}]] {scope} License")
            )
    templates += [
        (spdx_id, f"{prefix} {name}")
        for spdx_id, name in names
        for prefix in _NOTICE_PREFIXES
    ]
    identifiers = sorted({spdx_id for spdx_id, _ in templates} - {ALL_RIGHTS_RESERVED})
    return (
        *templates,
        *((spdx_id, tag.format(spdx_id)) for spdx_id in identifiers for tag in _TAGS),
    )


TEMPLATES = _build_standard_templates()
