"""Templates for matching licence names and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A template for the licence ``label``. A match must contain all ``key_phrases``, which are taken from ``text``.

    ``certainty`` is the score of an exact match: a licence name alone is weaker evidence than a notice.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    certainty: float = 1.0


def _name_template(label: str, phrase: str) -> Template:
    return Template(label, phrase, (phrase,), 0.5)


# Name-only templates for the three most common licence families.
FAMILY_NAMES = (
    _name_template("mit", "MIT License"),
    _name_template("apache", "Apache License"),
    _name_template("gpl", "General Public License"),
)

# Creative Commons licences: full name by abbreviation.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licences: name and version by label.
_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}


def _creative_commons_notices(terms: str, name: str) -> tuple[Template, ...]:
    short_name = f"CC {terms} 4.0"
    full_name = f"Creative Commons {name} 4.0"
    return (
        Template(f"cc-{terms}-4.0", f"Licensed under {short_name}", (short_name,)),
        Template(
            f"cc-{terms}-4.0",
            f"This work is licensed under a {full_name} International License",
            (full_name,),
        ),
    )


def _gnu_notices(label: str, name: str, version: str) -> tuple[Template, ...]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    phrases = (name, f"version {version}")
    return Template(label, header, phrases), Template(
        label, f"licensed under the {name}, version {version}", phrases
    )


# The opening sentences of the standard notices, as published with each licence.
_NOTICES = (
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template("mit", "Licensed under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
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
        ("free and unencumbered software", "public domain"),
    ),
    *(
        notice
        for label, licence in _GNU.items()
        for notice in _gnu_notices(label, *licence)
    ),
    *(
        notice
        for terms, name in _CREATIVE_COMMONS.items()
        for notice in _creative_commons_notices(terms, name)
    ),
)

_SPDX_TAGS = tuple(
    Template(
        label,
        f"SPDX-License-Identifier: {label}",
        (f"SPDX-License-Identifier: {label}",),
    )
    for label in dict.fromkeys(notice.label for notice in _NOTICES)
)

TEMPLATES = (
    *FAMILY_NAMES,
    *_NOTICES,
    *_SPDX_TAGS,
    _name_template("all-rights-reserved", "All rights reserved"),
)
