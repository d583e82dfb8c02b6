"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License template. A match needs at least a `coverage` fraction of its words, each within `slack` words of its
    expected position, and must contain every key phrase verbatim. Case and punctuation are ignored.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    coverage: float = 0.75
    slack: int = 4

    @classmethod
    def phrase(cls, label: str, text: str) -> Template:
        """Create a template that requires an exact phrase match."""
        return cls(label, text, (text,), coverage=1.0, slack=0)


def _gnu_notice(label: str, name: str) -> Template:
    text = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    return Template(label, text, (name, "free software"))


#: Phrases that identify a license family or the absence of a license.
FAMILY_PHRASES = (
    Template.phrase("cc-by", "cc by"),
    Template.phrase("gpl", "general public license"),
    Template.phrase("reserved", "all rights reserved"),
)

#: Opening text of common public licenses and their recommended notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Template("mit", "released under the MIT License", ("MIT License",), coverage=0.6),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
        coverage=0.6,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    _gnu_notice("gpl", "GNU General Public License"),
    _gnu_notice("lgpl", "GNU Lesser General Public License"),
    _gnu_notice("agpl", "GNU Affero General Public License"),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
        coverage=0.5,
    ),
    Template.phrase("cc-by-nc", "CC BY-NC"),
    Template.phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template.phrase("cc-by-nd", "CC BY-ND"),
    Template.phrase("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template.phrase("cc-by-sa", "CC BY-SA"),
    Template.phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template.phrase("cc0", "CC0 1.0"),
)

#: Titles at the start of full license texts.
TITLES = (
    Template.phrase("apache-2.0", "Apache License, Version 2.0, January 2004"),
    Template.phrase("gpl-2.0", "GNU General Public License, Version 2, June 1991"),
    Template.phrase("gpl-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    Template.phrase(
        "lgpl-2.1", "GNU Lesser General Public License, Version 2.1, February 1999"
    ),
    Template.phrase(
        "lgpl-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"
    ),
    Template.phrase(
        "agpl-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"
    ),
    Template.phrase("mpl-2.0", "Mozilla Public License Version 2.0"),
    Template.phrase("epl-2.0", "Eclipse Public License - v 2.0"),
    Template.phrase("bsl-1.0", "Boost Software License - Version 1.0"),
)

#: SPDX short identifiers for widely used licenses.
SPDX_IDS = (
    *(
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "BSL-1.0",
        "Zlib",
        "Unlicense",
    ),
    *("MPL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "Artistic-2.0"),
    *("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GFDL-1.3"),
    *(
        "CC0-1.0",
        "CC-BY-4.0",
        "CC-BY-SA-4.0",
        "CC-BY-NC-4.0",
        "CC-BY-ND-4.0",
        "ODbL-1.0",
    ),
)
SPDX_TAGS = tuple(
    Template.phrase(name.lower(), f"SPDX-License-Identifier: {name}")
    for name in SPDX_IDS
)

TEMPLATES = (*FAMILY_PHRASES, *NOTICES, *TITLES, *SPDX_TAGS)
