"""Templates for matching the names and standard notices of common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text template that identifies the licence ``label``.

    Square brackets mark key phrases. All of them must be present, while the remaining text may vary
    slightly. A template without brackets must match exactly. Matching ignores case and punctuation.
    """

    label: str
    wording: str


# Licence family names.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Specific versions and variants, plus public domain and all-rights-reserved statements.
VARIANT_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Standard notices and opening grant clauses found in licensed files.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache-2.0",
        'Licensed under the [Apache] License, Version [2.0] (the "License"); [you may not use] this file '
        "[except in compliance] with the License. You may obtain a copy of the License at",
    ),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: [you can redistribute it] and/or modify it under the terms of the "
            f"[GNU General Public License] as published by the Free Software Foundation, either [version {version}] "
            "of the License, or (at your option) any later version.",
        )
        for version in (2, 3)
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose with or without fee] "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software [released into the public domain]. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = FAMILY_NAMES + VARIANT_NAMES + NOTICES
