"""Text templates for license detection: titles, standard notices and the terms of short licenses."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_name_variants(*names: str) -> list[str]:
    return [
        variant for name in names for variant in (name, f"Licensed under the {name}")
    ]


def _build_creative_commons_variants(code: str) -> list[str]:
    elements = "-".join(
        _CREATIVE_COMMONS_ELEMENTS[element] for element in code.split("-")
    )
    return _build_name_variants(
        f"CC {code} 4.0", f"Creative Commons {elements} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "MIT": [*_build_name_variants("MIT License"), _MIT],
    "ISC": [*_build_name_variants("ISC License"), _ISC],
    "BSD-2-Clause": [*_build_name_variants("BSD 2-Clause License"), _BSD],
    "BSD-3-Clause": [
        *_build_name_variants("BSD 3-Clause License"),
        f"{_BSD} {_NO_ENDORSEMENT}",
        _NO_ENDORSEMENT,
    ],
    "Apache-2.0": [*_build_name_variants("Apache License, Version 2.0"), _APACHE],
    "PSF-2.0": _build_name_variants("Python Software Foundation License, Version 2"),
    "MPL-1.1": _build_name_variants("Mozilla Public License, Version 1.1"),
    "MPL-2.0": [*_build_name_variants("Mozilla Public License, Version 2.0"), _MOZILLA],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": _build_name_variants(
        "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"
    ),
    **{
        f"GFDL-{version}": _build_name_variants(
            f"GNU Free Documentation License, Version {version}"
        )
        for version in ("1.2", "1.3")
    },
    **{
        spdx_id: [
            *_build_name_variants(f"{name}, version {version}"),
            _GNU.format(name=name, version=version),
        ]
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": _build_creative_commons_variants(code)
        for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

# Text templates for each license, keyed by SPDX identifier.
TEMPLATES = {
    spdx_id: (*texts, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id, texts in _LICENSE_TEXTS.items()
}
TEMPLATES[ALL_RIGHTS_RESERVED] = ("All rights reserved",)
