"""Text templates for licence detection, by SPDX identifier."""

from importlib.resources import files

# Common formats for one-line licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
)

# Licence names as they appear in one-line notices.
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}

# Grant clauses and standard file headers, quoted from the licences.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version {} of the License, or (at your option) any"
    " later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _load_licence_texts(licence: str) -> list[str]:
    """Load the full licence text and, if it has an appendix, a variant containing only the terms.

    The AGPL-3.0 and CC BY, BY-NC and BY-ND 4.0 files are reconstructed from GPL-3.0 and CC BY-SA 4.0.
    They are for matching only and are not authoritative copies.
    """
    text = (files(__package__) / "licences" / f"{licence}.txt").read_text(
        encoding="utf-8"
    )
    terms, end_marker, appendix = text.partition(_END_OF_TERMS)
    return [text, terms + end_marker] if appendix else [text]


COMMON_TEMPLATES = (
    *(
        (licence, text)
        for licence in (*_LICENCE_NAMES, "Unlicense")
        for text in _load_licence_texts(licence)
    ),
    *(
        (licence, fmt.format(name))
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for fmt in _NOTICE_FORMATS
    ),
    *_CLAUSES.items(),
)
