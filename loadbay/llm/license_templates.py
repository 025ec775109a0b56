"""Text templates for detecting common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text and its ``label``. ``tolerance`` is the allowed fraction of word-level edits."""

    label: str
    text: str
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.tolerance < 1:
            raise ValueError("A tolerance must be at least 0 and below 1.")


# Standard names of the four most common licences.
COMMON_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional names and abbreviations, which must match word for word.
OTHER_NAMES = (
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version."""

# Standard notices that each licence asks authors to include. They are often adapted, so matching is fuzzy.
_NOTICE_TEXTS = {
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
NOTICES = tuple(
    Template(label, text, tolerance=0.2) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
