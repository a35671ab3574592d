"""Names and standard notices of common public licenses."""

# Phrases that explicitly name a license, mapped to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation"
)

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices and distinctive sentences from each license's text, keyed by label.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        _GNU_NOTICE.format("Affero General"),
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD Clause",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "To the extent possible under law, has waived all copyright and related or neighboring "
        "rights to this work",
    ),
    **{
        f"cc-{abbreviation.lower()}": (
            f"Licensed under CC {abbreviation}",
            f"This work is licensed under a Creative Commons {name} License",
        )
        for abbreviation, name in _CREATIVE_COMMONS.items()
    },
    "gpl": (
        "Licensed under the GNU General Public License",
        _GNU_NOTICE.format("General"),
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        _GNU_NOTICE.format("Lesser General"),
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, Version 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
