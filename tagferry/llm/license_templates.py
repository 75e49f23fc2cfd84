"""Templates of licence names and standard notices for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. Matching ignores case and punctuation.

    Attributes:
        key_phrases: phrases from the text that a match must contain verbatim. If empty, the whole
            text must match verbatim.
        min_coverage: minimum weighted fraction of words that must match; rare words weigh more.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    min_coverage: float = 0.75


# Unversioned names of the most common licences.
COMMON_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of specific versions, variants and less common licences.
EXACT_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd-2-clause", "BSD-2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD-3-Clause"),
    LicenseTemplate("bsl-1.0", "Boost Software License, Version 1.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""


def _gnu_notice(label: str, name: str, version: str) -> LicenseTemplate:
    text = _GNU_NOTICE.format(name=name, version=version)
    return LicenseTemplate(label, text, (name, f"version {version}"))


# Standard grants and file headers prescribed by the licences. Copies are often modified.
NOTICES = (
    _gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    _gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        ("Apache", "in compliance with"),
    ),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS, ("must retain", "must reproduce")),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
        ("must retain", "must reproduce", "endorse or promote"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: 1. The origin of this software must not be misrepresented""",
        ("including commercial applications", "must not be misrepresented"),
    ),
)

TEMPLATES = COMMON_NAMES + EXACT_NAMES + NOTICES
