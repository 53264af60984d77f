"""Licence notice templates used by the licence scanner."""

import re
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice, with its required key phrases in square brackets.

    The first key phrase determines the match position. Later ones may be a few words away from
    their expected offsets. Other words only add to the score. Matches of *base* templates are
    counted.
    """

    label: str
    notice: str
    base: bool = False

    def parse(self) -> tuple[list[tuple[int, str]], list[list[tuple[int, str]]]]:
        """Return all words and each key phrase's words, with offsets from the first key phrase."""
        lowered = self.notice.encode().lower().decode()
        segments = [
            re.findall(WORD_PATTERN, part) for part in re.split(r"[\[\]]", lowered)
        ]
        if len(segments) < 3 or not all(segments[1::2]):
            raise ValueError(
                f"the notice of {self.label} needs key phrases with words in them"
            )
        words, phrases = [], []
        for segment_idx, segment in enumerate(segments):
            positioned_words = list(enumerate(segment, len(words) - len(segments[0])))
            words += positioned_words
            phrases += [positioned_words] * (segment_idx % 2)
        return words, phrases


# Standard notice wording for common public licences.
_GNU_NOTICE = (
    "under the terms of the [GNU {} Public License] as published by the Free Software Foundation,"
    " either [version {}] of the License"
)
_BSD_NOTICE = (
    "[Redistribution and use in source and binary forms], with or without modification,"
    " [are permitted] provided that the following conditions are met"
)
TEMPLATES = (
    LicenceTemplate("mit", "Released [under the MIT License]", base=True),
    LicenceTemplate(
        "apache-2", "Licensed under the [Apache License, Version 2].0", base=True
    ),
    LicenceTemplate("cc-by-nc", "Licensed under [CC BY-NC] 4.0", base=True),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to [any person obtaining]",
    ),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenceTemplate("gpl-2", _GNU_NOTICE.format("General", 2)),
    LicenceTemplate("gpl-3", _GNU_NOTICE.format("General", 3)),
    LicenceTemplate(
        "gpl-2", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenceTemplate(
        "gpl-3", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenceTemplate("lgpl-2.1", _GNU_NOTICE.format("Lesser General", 2.1)),
    LicenceTemplate("lgpl-3", _GNU_NOTICE.format("Lesser General", 3)),
    LicenceTemplate("agpl-3", _GNU_NOTICE.format("Affero General", 3)),
    LicenceTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenceTemplate("bsd", _BSD_NOTICE),
    LicenceTemplate(
        "isc", "and/or [distribute this software for any purpose] [with or without fee]"
    ),
    LicenceTemplate(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
    LicenceTemplate("cc0", "dedicated to the public domain under [CC0 1.0] Universal"),
    LicenceTemplate("cc-by", "Licensed under [CC BY 4.0]"),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenceTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenceTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    LicenceTemplate("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    LicenceTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
)
