"""Licence statements to look for, and the phrases that name a licence outright."""

from __future__ import annotations

from typing import NamedTuple


class Statement(NamedTuple):
    label: str
    phrase: str  # must stand in the statement, word for word
    text: str


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

STATEMENTS = (
    Statement("mit", "mit license", "Released under the MIT License"),
    Statement(
        "mit",
        "permission is hereby granted free of charge",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Statement("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    Statement(
        "apache",
        "apache license",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    ),
    Statement("gpl", "gnu general public license", "This work is licensed under the GNU General Public License, version 3"),
    Statement(
        "gpl",
        "gnu general public license",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    ),
    Statement(
        "lgpl",
        "lesser general public license",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    Statement(
        "mpl",
        "mozilla public license",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    Statement(
        "bsd",
        "source and binary forms",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ),
    Statement(
        "isc",
        "with or without fee is hereby granted",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Statement(
        "unlicense",
        "unencumbered software released into the public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Statement("cc-by", "cc by 4 0", "Licensed under CC BY 4.0"),
    Statement("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    Statement("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    Statement(
        "cc-by",
        "creative commons attribution 4 0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Statement(
        "cc-by-sa",
        "creative commons attribution sharealike",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    Statement(
        "cc-by-nc",
        "creative commons attribution noncommercial",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
)
