"""Templates for detecting license mentions and standard license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard wording of a license statement, with required key phrases in [brackets].

    Matching ignores case and punctuation. A ``mention`` only names a license, which is weaker
    evidence than a notice that applies it.
    """

    label: str
    wording: str
    mention: bool = False


MENTION_TEMPLATES = (
    Template("gpl", "[GNU General Public License]", mention=True),
    Template("apache", "[Apache License]", mention=True),
    Template("cc-by", "[CC BY]", mention=True),
    Template("mit", "[MIT License]", mention=True),
)

# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The opening words of each license's published notice, and common short forms.
NOTICE_TEMPLATES = (
    *(
        Template(label, f"licensed under the [{name}], [version {version}]")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the [{name}] as published by "
            f"the Free Software Foundation, [either version {version} of the License]",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(Template(f"cc-{code}-4.0", f"[CC {code} 4.0]") for code in _CREATIVE_COMMONS),
    *(
        Template(f"cc-{code}-4.0", f"[Creative Commons {name} 4.0]")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to [deal in the Software without restriction]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose] with or without "
        "fee is hereby granted",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "epl-2.0",
        "made available under the terms of the [Eclipse Public License] [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES)
