"""Licence notices one after the other, in choices, and inside long texts."""

from __future__ import annotations

import random
import time

import pytest

from marquee.llm.licences import TEMPLATES, LicenceScanner

SCANNER = LicenceScanner(TEMPLATES)


def names(text):
    return [row[0] for row in SCANNER.scan(text)]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 40])
@pytest.mark.parametrize("name, notice", [("MIT", "Released under the MIT License."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
                                          ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
                                          ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.")])
def test_every_copy_in_a_row_counts(name, notice, n):
    found = SCANNER.scan(" ".join([notice] * n))
    assert [row[0] for row in found] == [name] * n
    assert [row[3] for row in found] == [k * (len(notice) + 1) for k in range(n)]


def test_a_choice_of_licences():
    assert names("Licensed under the MIT license or the Apache License, Version 2.0, at your option.") == ["MIT", "Apache-2.0"]
    assert names("Released under the BSD License or the MIT License") == ["BSD", "MIT"]


def test_planted_notices_are_all_found():
    """Notices of every template between made-up words: the planted ones and no others, in place."""
    rng = random.Random(4)
    filler = ["stone", "river", "under", "the", "license", "version", "cloud", "work", "of", "this"]
    plain = [(name, notice) for name, notice in TEMPLATES if not notice.startswith("or ")]
    for _ in range(60):
        text, want = "", []
        for name, notice in rng.sample(plain, 4):
            text += " ".join(rng.choices(filler, k=rng.randint(5, 60))) + " stone. "
            want.append((name, len(text)))
            text += notice + " Cloud "
        found = [(row[0], row[3]) for row in SCANNER.scan(text)]
        assert found == want


def test_many_notices_in_one_text_take_linear_time():
    begun = time.process_time()
    assert len(names("Released under the MIT License. And more words here. " * 20_000)) == 20_000
    assert time.process_time() - begun < 30
