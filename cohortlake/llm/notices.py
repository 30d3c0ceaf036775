"""Short phrases that identify a text's license."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A lowercase phrase and the label of the license it identifies.

    The ``fixed`` words distinguish this license from similar ones, so they must match exactly:
    "version 3" is one edit from "version 2" but is not a typo of it.
    """

    label: str
    phrase: str
    fixed: str = ""


# Standard wordings and SPDX tags of common licenses, plus "all rights reserved".
NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "under the terms of the mit license", "mit"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    Notice("mit", "spdx license identifier mit", "mit"),
    Notice("apache-2", "apache license version 2", "2"),
    Notice("apache-2", "apache license 2 0", "2"),
    Notice("apache-2", "spdx license identifier apache 2", "2"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("bsd", "under the bsd license", "bsd"),
    Notice("bsd", "spdx license identifier bsd", "bsd"),
    Notice("isc", "under the isc license", "isc"),
    Notice("mpl-2", "mozilla public license version 2", "2"),
    Notice("mpl-2", "mozilla public license v 2", "2"),
    Notice("gpl", "gnu general public license as published by"),
    Notice("gpl-2", "gnu general public license version 2", "2"),
    Notice("gpl-2", "spdx license identifier gpl 2", "gpl 2"),
    Notice("gpl-3", "gnu general public license version 3", "3"),
    Notice("gpl-3", "spdx license identifier gpl 3", "gpl 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("cc0", "cc0 1 0 universal", "cc0"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", "4"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("public-domain", "released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)
