"""Default templates for license scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for. Phrases must match exactly; others may be edited or partial."""

    label: str
    text: str
    is_phrase: bool = False


# Phrases that declare the three most common licenses in a corpus.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License", is_phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", is_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_phrase=True),
)

# Additional license names, plus the statement that no license is granted.
MORE_PHRASES = (
    LicenseTemplate(
        "agpl-3", "GNU Affero General Public License, version 3", is_phrase=True
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved", is_phrase=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", is_phrase=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", is_phrase=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", is_phrase=True),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", is_phrase=True
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", is_phrase=True),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", is_phrase=True),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", is_phrase=True),
)

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_GPL_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {} General Public License as published by the Free Software Foundation, either version {} of
    the License, or (at your option) any later version.
"""

# Grant clauses and standard notices of well-known public licenses.
NOTICES = (
    LicenseTemplate("agpl-3", _GPL_NOTICE.format("GNU Affero", 3)),
    LicenseTemplate(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate("bsd-2-clause", _BSD_TERMS),
    LicenseTemplate("bsd-3-clause", _BSD_TERMS + _BSD_THIRD_CLAUSE),
    LicenseTemplate("gpl-2", _GPL_NOTICE.format("GNU", 2)),
    LicenseTemplate("gpl-3", _GPL_NOTICE.format("GNU", 3)),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "lgpl-2.1", _GPL_NOTICE.format("GNU Lesser", 2.1).replace("program", "library")
    ),
    LicenseTemplate(
        "lgpl-3", _GPL_NOTICE.format("GNU Lesser", 3).replace("program", "library")
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)
