"""Default templates for license detection."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license `label`.

    A text block matches if it contains at least a `containment` fraction of the template's word bigrams. A `verbatim`
    template matches only its exact word sequence.
    """

    label: str
    text: str
    containment: float = 0.8
    verbatim: bool = False


def phrase(label: str, text: str) -> LicenseTemplate:
    """Create a verbatim template for a phrase that is too short for fuzzy matching."""
    return LicenseTemplate(label, text, 1.0, verbatim=True)


def read_templates(
    folder: str | Path, containment: float = 0.8
) -> list[LicenseTemplate]:
    """Load one template per `<label>.txt` file in a local folder, such as the texts of the SPDX license list."""
    paths = sorted(Path(folder).glob("*.txt"))
    if not paths:
        raise FileNotFoundError(f"{folder} holds no license texts")
    return [
        LicenseTemplate(path.stem, path.read_text(encoding="utf-8"), containment)
        for path in paths
    ]


# Phrases for which every occurrence is reported.
BASE_PHRASES = (
    phrase("mit", "under the MIT license"),
    phrase("apache-2", "Apache License, Version 2"),
    phrase("cc-by-nc", "CC BY-NC"),
)

# Additional short license names, including SPDX tags.
NAMES = (
    phrase("mit", "SPDX-License-Identifier: MIT"),
    phrase("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    phrase("bsd", "SPDX-License-Identifier: BSD"),
    phrase("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    phrase("gpl-2", "GNU General Public License, version 2"),
    phrase("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    phrase("gpl-3", "GNU General Public License, version 3"),
    phrase("lgpl", "GNU Lesser General Public License"),
    phrase("agpl", "GNU Affero General Public License"),
    phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase("cc-by-sa", "CC BY-SA"),
    phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase("cc0", "CC0 1.0 Universal"),
    phrase("all-rights-reserved", "All rights reserved"),
)

# Standard notices of common licenses, fuzzy-matched because copies get rewrapped, commented out or slightly reworded.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "gpl-family",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
    ),
)

# Base phrases come first so that they can be identified by template index.
TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES)
