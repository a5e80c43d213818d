"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text that assigns ``label`` when at least ``min_score`` of its word n-grams match.

    A template with a ``min_score`` of 1 requires an exact phrase match.
    """

    name: str
    label: str
    text: str
    min_score: float = 0.6


# The names of the three most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit name", "mit", "MIT License", 1.0),
    LicenseTemplate("apache name", "apache", "Apache License", 1.0),
    LicenseTemplate("gpl name", "gpl", "General Public License", 1.0),
)

# Other license names and short markers.
MARKER_TEMPLATES = (
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License", 1.0),
    LicenseTemplate("agpl name", "agpl", "Affero General Public License", 1.0),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License", 1.0),
    LicenseTemplate("bsd name", "bsd", "BSD License", 1.0),
    LicenseTemplate("cc0 mark", "cc0", "CC0 1.0", 1.0),
    LicenseTemplate("cc-by mark", "cc-by", "CC BY 4.0", 1.0),
    LicenseTemplate("cc-by-sa mark", "cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-nc mark", "cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd mark", "cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate(
        "rights reserved", "all-rights-reserved", "All rights reserved", 1.0
    ),
)

# The standard notices that public licenses ask to be attached to a work.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit notice",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + MARKER_TEMPLATES + NOTICE_TEMPLATES
