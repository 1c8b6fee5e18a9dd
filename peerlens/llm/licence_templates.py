"""Text templates for licence detection: short notices, file headers and short licences."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, UNKNOWN, RESTRICTED, PROPRIETARY = CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Template(NamedTuple):
    """One text variant of a licence. ``CATEGORIES`` is ordered from least to most restrictive."""

    licence: str
    category: str
    text: str


# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# Maps each SPDX identifier to its category and the aliases used in notices.
_NAMED_LICENCES = {
    "MIT": (PERMISSIVE, ["the MIT License"]),
    "ISC": (PERMISSIVE, ["the ISC License"]),
    "BSD-2-Clause": (
        PERMISSIVE,
        ["the BSD 2-Clause License", "the Simplified BSD License"],
    ),
    "BSD-3-Clause": (PERMISSIVE, ["the BSD 3-Clause License", "the New BSD License"]),
    "Apache-2.0": (
        PERMISSIVE,
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    "BSL-1.0": (PERMISSIVE, ["the Boost Software License, Version 1.0"]),
    "MPL-2.0": (COPYLEFT, ["the Mozilla Public License, Version 2.0"]),
    "EPL-2.0": (COPYLEFT, ["the Eclipse Public License 2.0"]),
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0 1.0 Universal"]),
    "Unlicense": (PUBLIC_DOMAIN, ["the Unlicense"]),
}

# The GNU licences and their versions.
_GNU = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GFDL": ("Free Documentation License", ["1.2", "1.3"]),
}

# Creative Commons licence elements, their combinations and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Verbatim grants and conditions of short licences, and standard headers of long ones.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version."""
_PASSAGES = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def _build_notice_templates(
    licence: str, category: str, aliases: list[str]
) -> list[Template]:
    texts = [
        f"{prefix} {name}"
        for prefix in _NOTICE_PREFIXES
        for name in (*aliases, licence)
    ]
    texts.append(f"License-Identifier: {licence}")
    return [Template(licence, category, text) for text in texts]


def standard_templates() -> list[Template]:
    """Return templates for common software and content licences and all-rights-reserved notices."""
    templates = [Template("All-Rights-Reserved", PROPRIETARY, "All rights reserved.")]
    for licence, (category, aliases) in _NAMED_LICENCES.items():
        templates += _build_notice_templates(licence, category, aliases)
    templates += [
        Template(name, _NAMED_LICENCES[name][0], text)
        for name, text in _PASSAGES.items()
    ]
    for family, (name, versions) in _GNU.items():
        templates += _build_notice_templates(
            family, COPYLEFT, [f"the GNU {name}", f"the {family}"]
        )
        for version in versions:
            licence = f"{family}-{version}"
            short_version = version.removesuffix(".0")
            aliases = [
                f"the GNU {name}, version {short_version}",
                f"the GNU {name} v{version}",
            ]
            templates += _build_notice_templates(
                licence, COPYLEFT, [*aliases, f"the {family}v{short_version}"]
            )
            header = _GNU_HEADER.format(name=name, version=short_version)
            templates.append(Template(licence, COPYLEFT, header))
    for kind, category in _CC_KINDS.items():
        name = "-".join(_CC_ELEMENTS[element] for element in kind.split("-"))
        for version in _CC_VERSIONS:
            aliases = [f"a Creative Commons {name} {version}"]
            templates += _build_notice_templates(
                f"CC-{kind}-{version}", category, aliases
            )
    return templates


def load_templates(directory: str, category: str = UNKNOWN) -> list[Template]:
    """Load a template from each ``<licence>.txt`` in a local directory, e.g. the SPDX texts."""
    files = sorted(Path(directory).glob("*.txt"))
    return [Template(file.stem, category, file.read_text("utf-8")) for file in files]
