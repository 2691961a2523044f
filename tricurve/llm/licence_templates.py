"""Text templates for detecting common licences, taken from their public notices, titles and key clauses."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# SPDX identifier -> names used for the licence in notices.
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["the Unlicense"],
}

# SPDX identifier -> (name, version).
_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons licence conditions: abbreviation -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENCE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_ENDORSEMENT}",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(SPDX identifier, template text)`` pairs, with several templates per licence."""
    names = dict(_LICENCE_NAMES)
    templates = [
        *_LICENCE_PASSAGES.items(),
        (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
    ]
    for licence, (name, version) in _GNU_LICENCES.items():
        names[licence] = [f"the {name}, version {version}", f"the GNU {licence}"]
        notice = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version."
        )
        templates.append((licence, notice))
    for abbrev, full_name in _CREATIVE_COMMONS.items():
        names[f"CC-{abbrev}-4.0"] = [
            f"CC {abbrev} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
    for licence, aliases in names.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        for name in aliases:
            title = name.removeprefix("the ").removeprefix("a ")
            templates += [
                (licence, text)
                for text in (title, f"Licensed under {name}", f"Released under {name}")
            ]
    return templates
