"""Standard licence notice texts, using the wording that each licence recommends."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text and the label assigned to documents that contain it."""

    label: str
    text: str


# Licence names, matched as exact phrases anywhere in a text.
LICENSE_NAMES = (
    Notice("gpl", "GNU General Public License"),
    Notice("apache", "Apache License"),
    Notice("cc-by", "CC BY"),
    Notice("mit", "MIT License"),
)

# Title and version of each GNU licence, keyed by SPDX identifier.
_GNU_LICENSES = {
    "gpl-2.0": ("General Public License", "2"),
    "gpl-3.0": ("General Public License", "3"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3.0": ("Lesser General Public License", "3"),
    "agpl-3.0": ("Affero General Public License", "3"),
}
_GNU_NOTICE_TEMPLATES = (
    "licensed under the GNU {}, version {}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " as published by the Free Software Foundation, either version {}",
)

# Creative Commons licence titles, keyed by short name.
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices for other licences and for "all rights reserved" statements.
_NOTICE_TEXTS = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

_SPDX_IDENTIFIERS = (
    *_GNU_LICENSES,
    "apache-2.0",
    "mit",
    "bsd",
    "isc",
    "mpl-2.0",
    "unlicense",
    "cc0-1.0",
)

LICENSE_NOTICES = (
    *(
        Notice(label, text.format(*name))
        for label, name in _GNU_LICENSES.items()
        for text in _GNU_NOTICE_TEMPLATES
    ),
    *(
        Notice(label, f"licensed under {label} 4.0")
        for label in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        Notice(
            label,
            f"licensed under a Creative Commons {title} 4.0 International License",
        )
        for label, title in _CREATIVE_COMMONS_LICENSES.items()
    ),
    *(Notice(label, text) for label, texts in _NOTICE_TEXTS.items() for text in texts),
    *(
        Notice(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_IDENTIFIERS
    ),
)
