"""Default phrase and notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to search for. Phrases must match word for word; notices allow fuzzy matches.

    `needs` lists the terms that a fuzzy match must leave intact, such as license name and version.
    """

    label: str
    text: str
    is_phrase: bool = False
    needs: tuple[str, ...] = ()


# License names and excerpts from the standard notices provided by their publishers.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "MIT license", is_phrase=True),
    LicenseTemplate("apache", "Apache license", is_phrase=True),
    LicenseTemplate("gpl", "General Public License", is_phrase=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        needs=("Apache", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        needs=("Apache", "2.0"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        needs=("GNU General",),
    ),
    LicenseTemplate(
        "gpl-2.0", "GNU General Public License version 2", needs=("GNU General", "2")
    ),
    LicenseTemplate(
        "gpl-3.0", "GNU General Public License version 3", needs=("GNU General", "3")
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        needs=("Mozilla", "2.0"),
    ),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0"),
    LicenseTemplate("cc-by-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "CC BY-SA 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("cc-by-nc-4.0", "CC BY-NC 4.0"),
    LicenseTemplate("cc-by-nc-4.0", "Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate("cc-by-nd-4.0", "CC BY-ND 4.0"),
    LicenseTemplate("cc-by-nd-4.0", "Commons Attribution-NoDerivatives 4.0"),
    LicenseTemplate("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0", needs=("NC-SA 4.0",)),
    LicenseTemplate("cc-by-nc-sa-4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    LicenseTemplate("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0", needs=("NC-ND 4.0",)),
    LicenseTemplate("cc-by-nc-nd-4.0", "Attribution-NonCommercial-NoDerivatives 4.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
