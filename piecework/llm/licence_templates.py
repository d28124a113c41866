"""Text templates for licence detection. Double braces mark required key phrases."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence ``label`` and one variant of its text. ``base`` marks a name-only template."""

    label: str
    wording: str
    base: bool = False


NAME_TEMPLATES = (
    LicenceTemplate("gpl", "{{GNU General Public License}}", base=True),
    LicenceTemplate("apache", "{{Apache License}}", base=True),
    LicenceTemplate("cc-by", "{{CC BY}}", base=True),
    LicenceTemplate("mit", "{{MIT License}}", base=True),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {{GNU General Public License}} as published by the Free Software Foundation, either "
    "{{version %d}} of the License, or (at your option) any later version."
)

# Short licence references and the opening text of standard licence notices.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "gpl-2.0", "under the {{GNU General Public License}}, {{version 2}}"
    ),
    LicenceTemplate(
        "gpl-3.0", "under the {{GNU General Public License}}, {{version 3}}"
    ),
    LicenceTemplate("gpl-2.0", _GNU_NOTICE % 2),
    LicenceTemplate("gpl-3.0", _GNU_NOTICE % 3),
    LicenceTemplate("lgpl", "GNU {{Lesser General Public License}}"),
    LicenceTemplate("agpl", "GNU {{Affero General Public License}}"),
    LicenceTemplate("gfdl", "GNU {{Free Documentation License}}"),
    LicenceTemplate("apache-2.0", "under the {{Apache License}}, {{Version 2.0}}"),
    LicenceTemplate("apache-2.0", "www.{{apache.org/licenses/LICENSE-2.0}}"),
    LicenceTemplate("mpl-2.0", "the {{Mozilla Public License}}, v. {{2.0}}"),
    LicenceTemplate("epl", "the {{Eclipse Public License}}"),
    LicenceTemplate("bsl-1.0", "the {{Boost Software License}}, Version 1.0"),
    LicenceTemplate(
        "mit",
        "{{Permission is hereby granted}}, {{free of charge}}, to any person obtaining a copy of "
        'this software and associated documentation files (the "Software"), {{to deal in}} the '
        "Software without restriction",
    ),
    LicenceTemplate(
        "bsd",
        "{{Redistribution and use}} in {{source and binary forms}}, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    LicenceTemplate(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    LicenceTemplate(
        "zlib",
        "{{Permission is granted to anyone}} to use this software for any purpose, including "
        "commercial applications, and to alter it and {{redistribute it freely}}",
    ),
    LicenceTemplate(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    LicenceTemplate("cc0", "{{CC0 1.0}} Universal"),
    LicenceTemplate("cc-by", "{{Creative Commons Attribution}}"),
    LicenceTemplate("cc-by-sa", "{{CC BY-SA}}"),
    LicenceTemplate("cc-by-sa", "{{Creative Commons}} {{Attribution-ShareAlike}}"),
    LicenceTemplate("cc-by-nc", "{{CC BY-NC}}"),
    LicenceTemplate("cc-by-nc", "{{Creative Commons}} {{Attribution-NonCommercial}}"),
    LicenceTemplate("cc-by-nd", "{{CC BY-ND}}"),
    LicenceTemplate("cc-by-nd", "{{Creative Commons}} {{Attribution-NoDerivatives}}"),
    LicenceTemplate("all-rights-reserved", "{{All rights reserved}}"),
    *(
        LicenceTemplate(
            spdx_id.lower(), "{{SPDX-License-Identifier}}: {{%s}}" % spdx_id
        )
        for spdx_id in (
            "MIT",
            "Apache-2.0",
            "BSD",
            "ISC",
            "MPL-2.0",
            "GPL-2.0",
            "GPL-3.0",
        )
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
