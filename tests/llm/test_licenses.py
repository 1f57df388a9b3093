"""Licence notices: where they are found, and the best passages against all passages."""

from __future__ import annotations

import random

from aerolake.llm.decontaminate import words_of
from aerolake.llm.license_templates import full_texts, license_templates
from aerolake.llm.licenses import Scanner, bigrams

SCANNER = Scanner(license_templates())


def found(text):
    return [(n.license, n.first_line, n.n_lines) for n in SCANNER.scan(text)]


def names(text):
    return [n.license for n in SCANNER.scan(text)]


# The owners and years in the following texts are made up for the test.
MIT_FILE = """The MIT License (MIT)

Copyright (c) 2019 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL_HEADER = """# Copyright (C) 2011 Example Authors
#
# This file is part of Example.
#
# Example is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# Example is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with Example.  If not, see <http://www.gnu.org/licenses/>.
import os
"""


def test_full_texts_and_headers():
    # The last line repeats words from before, so the passage ends at the line above it.
    assert found(MIT_FILE) == [("MIT", 4, 16)]
    assert names(GPL_HEADER.format(3)) == ["GPL-3.0"]
    assert names(GPL_HEADER.format(2)) == ["GPL-2.0"]
    for name, text in full_texts():
        assert names("Some words before it.\n" + text + "\nSome words after it.") == [name]


def test_short_forms():
    forms = {
        "This project is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "It is distributed under the terms of the Apache License 2.0, see LICENSE.": ["Apache-2.0"],
        "This program is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Released under the GNU General Public License.": ["GPL"],
        "The MIT team gave a general talk about the license of a public work.": [],
    }
    assert {text: names(text) for text in forms} == forms


def test_notice_inside_a_longer_line():
    text = "The tool was written in spring by two people. Released under the MIT License. Send your questions to the list."
    assert found(text) == [("MIT", 0, 1)]
    assert found("A first line.\n" + text + " Licensed under CC BY 4.0. Thanks.") == [("MIT", 1, 1), ("CC-BY-4.0", 1, 1)]


def test_notice_over_lines_and_repeated():
    assert found("Intro\n\nReleased under\n the MIT\nLicense. More text") == [("MIT", 2, 3)]
    assert found("Released under the MIT License. " * 3000) == [("MIT", 0, 1)] * 3000


def all_pairs(words, templates):
    """Every passage against every template, by the definition of the margin in hundredths of 0.85."""
    spans = []
    for first in range(len(words)):
        for last in range(first + 2, len(words) + 1):
            passage = bigrams(words[first:last])
            for name, text in templates:
                template = bigrams(words_of(text))
                margin = 200 * len(passage & template) - 85 * (len(passage) + len(template))
                if margin >= 0:
                    spans.append((-margin, first, last, name))
    kept = []
    for _, first, last, name in sorted(spans):
        if all(last <= a or b <= first for a, b, _ in kept):
            kept.append((first, last, name))
    return sorted(kept)


def test_best_passages_equal_all_pairs():
    rng = random.Random(5)
    templates = [("B", "a b c d e f g h"), ("A", "d e a c b a d")]  # made-up words
    for _ in range(150):
        words = []
        while len(words) < 40:
            words += rng.choice(["a b c d e f g h", "d e a c b a d", "a b c", "x", "y z", "e f g h", "c d"]).split()
        text = "\n".join(words)
        got = [(n.first_line, n.first_line + n.n_lines) for n in Scanner(templates).scan(text)]
        assert got == [(a, b) for a, b, _ in all_pairs(words_of(text), templates)]
