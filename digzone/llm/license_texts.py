"""License detection templates: the names and standard notices of common licenses."""

from __future__ import annotations

from digzone.llm.licenses import Template

# The names of the four most common licenses.
COMMON_NAMES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("cc-by", "CC BY", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
)

# The names of other licenses, and of terms that restrict reuse.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("gfdl", "GNU Free Documentation License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("epl", "Eclipse Public License", verbatim=True),
    Template("cc-by", "Creative Commons Attribution", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("reserved", "All rights reserved", verbatim=True),
)

# One distinctive sentence from the standard notice of each license.
NOTICES = (
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "gnu",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        " without even the implied warranty of MERCHANTABILITY",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template(
        "mpl",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote"
        " the original software",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
