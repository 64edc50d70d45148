"""Default phrases and templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A license label and the notice text that identifies it."""

    label: str
    text: str


# Short phrases that identify a license when matched as consecutive words.
PHRASES = (
    LicenseNotice("mit", "under the mit license"),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)

# License names, and the opening sentences of standard license texts or file headers.
TEMPLATES = (
    LicenseNotice("all-rights-reserved", "All rights reserved."),
    LicenseNotice("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0 Universal"),
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("mit", "Released under the MIT License"),
    LicenseNotice("mit", "Distributed under the terms of the MIT License"),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
