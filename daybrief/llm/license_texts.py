"""Text templates used for licence detection."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A licence text pattern and the ``label`` assigned to documents that contain it.

    A phrase must match word for word. Other templates allow small edits, provided that all
    ``required`` words, which distinguish the notice from those of other licences, are present.
    Edits must not introduce ``excluded`` words, since these indicate different licence terms.
    """

    label: str
    text: str
    required: str = ""
    is_phrase: bool = False
    excluded: str = ""


PHRASES = (
    Template("mit", "mit license", is_phrase=True),
    Template("apache", "apache license", is_phrase=True),
    Template("gpl", "general public license", is_phrase=True),
)

# Standard notices prescribed by each licence, and their common short forms.
_SOFTWARE_NOTICES = (
    Template("mit", "Released under the MIT License", "mit"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Template("cc0", "CC0 1.0 Universal", "cc0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# GNU licence labels, mapped to the word that distinguishes each licence's name.
_GNU_VARIANTS = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}
_GNU_NOTICE_FORMATS = (
    "This work is licensed under the GNU {} General Public License",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " General Public License as published by the Free Software Foundation",
)
_GNU_NOTICES = tuple(
    Template(
        label,
        fmt.format(variant),
        f"GNU {variant} General",
        excluded="Lesser Library Affero",
    )
    for label, variant in _GNU_VARIANTS.items()
    for fmt in _GNU_NOTICE_FORMATS
)

# Creative Commons condition codes, mapped to their long-form spellings.
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": (
        "NoDerivatives",
        "NoDerivs",
        "No Derivatives",
        "No Derivs",
        "No Derivative Works",
    ),
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = (
    "NC NonCommercial Commercial SA ShareAlike Alike ND NoDerivatives NoDerivs Derivative"
    " Derivatives Derivs"
)


def _build_cc_notices(variant: str) -> Iterator[Template]:
    spellings = map(
        "-".join, product(*(_CC_CONDITIONS[code] for code in variant.split("-")))
    )
    names = [
        ("", f"CC {variant}"),
        *(("a ", f"Creative Commons {spelling}") for spelling in spellings),
    ]
    for (article, name), version in product(names, ("4.0", "3.0")):
        text = f"licensed under {article}{name} {version}"
        yield Template(f"cc-{variant.lower()}", text, name, excluded=_CC_TERMS)


# SPDX identifier prefixes for these licences.
_SPDX_NAMES = "MIT Apache GPL LGPL AGPL BSD ISC MPL Unlicense CC0".split()
_SPDX_TAGS = tuple(
    Template(name.lower(), f"SPDX-License-Identifier: {name}", name)
    for name in [*_SPDX_NAMES, *(f"CC-{variant}" for variant in _CC_VARIANTS)]
)

_CC_NOTICES = tuple(
    notice for variant in _CC_VARIANTS for notice in _build_cc_notices(variant)
)

TEMPLATES = PHRASES + _SOFTWARE_NOTICES + _GNU_NOTICES + _CC_NOTICES + _SPDX_TAGS
