"""Notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A `notice` that identifies a `license`. Licenses in one `family` have similar notices."""

    license: str
    family: str
    notice: str


_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the"
    " Free Software Foundation, either version {} of the License"
)
# Maps each SPDX identifier to the license name and version used in its notice.
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Common one-line notices, plus opening or distinctive sentences from the full license texts.
_NOTICES = {
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "All-Rights-Reserved": ["All rights reserved"],
}

TEMPLATES = (
    *(
        Template(name, name, notice)
        for name, notices in _NOTICES.items()
        for notice in notices
    ),
    *(
        Template(name, "GNU", notice_format.format(title, version))
        for name, (title, version) in _GNU.items()
        for notice_format in ("licensed under the GNU {}, version {}", _GNU_GRANT)
    ),
    *(
        Template(f"CC-{abbrev}-4.0", "Creative Commons", notice)
        for abbrev, full_name in _CREATIVE_COMMONS.items()
        for notice in (
            f"under CC {abbrev} 4.0",
            f"Creative Commons {full_name} 4.0 International",
        )
    ),
)
