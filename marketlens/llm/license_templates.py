"""Default notice templates for the license scanner."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template. Key phrases are enclosed in braces, and at least one is required."""

    label: str
    wording: str

    def __post_init__(self):
        if not re.search(r"\{[^{}]*[^\W_][^{}]*\}", self.wording):
            raise ValueError(f"The template for {self.label} has no key phrase")

    def parts(self) -> list[str]:
        """Split the wording on braces, leaving the key phrases at odd indices."""
        return re.split(r"[{}]", self.wording)


BASE_TEMPLATES = (
    Template("cc-by", "{cc by}"),
    Template("gpl", "{general public license}"),
    Template("reserved", "{all rights reserved}"),
)

# Standard short notices and opening sentences of public licenses, labeled with lowercase SPDX identifiers.
NOTICE_TEMPLATES = (
    Template("mit", "the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    Template("apache-2.0", "under the {Apache License}, Version {2.0}"),
    Template("gpl-2.0", "the {GNU General Public License}, version {2}"),
    Template("gpl-3.0", "the {GNU General Public License}, version {3}"),
    Template(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation either {version 2}",
    ),
    Template(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation either {version 3}",
    ),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template("agpl", "GNU {Affero General Public License}"),
    Template("mpl-2.0", "the {Mozilla Public License}, v. {2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0}"),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived from this "
        "software without {specific prior written permission}",
    ),
    Template(
        "bsd-4-clause",
        "All {advertising materials mentioning features} or use of this software {must display}",
    ),
    Template(
        "zlib",
        "The origin of this software {must not be misrepresented}; you must not claim that you "
        "{wrote the original software}",
    ),
    Template("bsl-1.0", "{Boost Software License}, Version {1.0}"),
    Template("epl-1.0", "{Eclipse Public License} v {1.0}"),
    Template("epl-2.0", "{Eclipse Public License} v {2.0}"),
    Template("eupl-1.2", "{European Union Public Licence} v. {1.2}"),
    Template("artistic-2.0", "the {Artistic License 2.0}"),
    Template(
        "cddl-1.0", "{Common Development and Distribution License}, Version {1.0}"
    ),
    Template("ofl-1.1", "the SIL {Open Font License}, Version {1.1}"),
    Template("odbl-1.0", "the {Open Database License}"),
    Template("gfdl", "the {GNU Free Documentation License}"),
)

# Versioned LGPL and AGPL notices. The version follows either the license name or the standard header wording.
GNU_VERSION_TEMPLATES = tuple(
    Template(
        label, f"GNU {{{variant} General Public License}} {infix} {{version {version}}}"
    )
    for label, variant, version in (
        ("lgpl-2.1", "Lesser", 2.1),
        ("lgpl-3.0", "Lesser", 3),
        ("agpl-3.0", "Affero", 3),
    )
    for infix in ("", "as published by the Free Software Foundation either")
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}
CREATIVE_COMMONS_TEMPLATES = tuple(
    Template(f"cc-{terms}-{version}", f"{{{name} {version}}}")
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for name in (
        f"CC {terms}",
        "Creative Commons "
        + " ".join(map(_CREATIVE_COMMONS_TERMS.get, terms.split("-"))),
    )
    for version in ("2.0", "3.0", "4.0")
)

SPDX_TAG_TEMPLATES = tuple(
    Template(label, f"{{SPDX-License-Identifier: {label}}}")
    for label in dict.fromkeys(
        template.label for template in NOTICE_TEMPLATES + GNU_VERSION_TEMPLATES
    )
)

DEFAULT_TEMPLATES = (
    BASE_TEMPLATES
    + NOTICE_TEMPLATES
    + GNU_VERSION_TEMPLATES
    + CREATIVE_COMMONS_TEMPLATES
    + SPDX_TAG_TEMPLATES
)
