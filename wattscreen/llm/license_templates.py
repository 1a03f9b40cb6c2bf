"""Default license text and notice templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license. Words in braces distinguish it from similar licenses and must all appear in a match."""

    license: str
    form: str
    text: str


# The operative paragraphs and standard headers of common licenses, keyed by SPDX identifier.
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": _BSD_TERMS
    + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
        products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
# The title and version of each GNU license.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}
# The abbreviation and full name of each Creative Commons license.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License names as they appear after "licensed under" in a one-line notice.
LICENSE_NAMES = (
    ("MIT", "the {MIT} License"),
    ("ISC", "the {ISC} License"),
    ("BSD-2-Clause", "the {BSD 2}-Clause License"),
    ("BSD-3-Clause", "the {BSD 3}-Clause License"),
    ("Apache-2.0", "the {Apache} License, Version {2}.0"),
    ("MPL-2.0", "the {Mozilla} Public License, Version {2}.0"),
    ("CC0-1.0", "{CC0} 1.0"),
    *(
        (spdx_id, f"the {{{title}}} Public License, version {{{v}}}")
        for spdx_id, (title, v) in GNU_LICENSES.items()
    ),
    *(
        (f"CC-{abbr}-{v}", f"{{CC {abbr} {v}}}")
        for abbr in CREATIVE_COMMONS
        for v in ("3.0", "4.0")
    ),
    *(
        (f"CC-{abbr}-4.0", f"a Creative Commons {{{full_name} 4.0}}")
        for abbr, full_name in CREATIVE_COMMONS.items()
    ),
)


def _gnu_header(title: str, version: str) -> str:
    return (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{{{title}}} Public License as published by the Free Software Foundation, "
        f"either version {{{version}}} of the License, or (at your option) any later version."
    )


COMMON_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, "text", text)
        for spdx_id, text in LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx_id, "text", _gnu_header(*title_version))
        for spdx_id, title_version in GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, "notice", f"{verb} under {name}")
        for spdx_id, name in LICENSE_NAMES
        for verb in ("licensed", "released", "distributed")
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "{All rights reserved}"
    ),
)
