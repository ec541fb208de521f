"""Each license by its short statement, its identifier and its notice, next to the relatives it could be taken for."""

import pytest

from wayfarer.llm import licenses

STATED = {
    "Licensed under the BSD 2-Clause License": "BSD-2-Clause",
    "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
    "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "SPDX-License-Identifier: ISC": "ISC",
    "Released under the ISC License": "ISC",
    "Released under the MIT License": "MIT",
    "Released under the Unlicense": "Unlicense",
    "Licensed under EPL-2.0": "EPL-2.0",
    "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
    "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
    "Licensed under LGPL-3.0": "LGPL-3.0",
    "Licensed under AGPL-3.0": "AGPL-3.0",
    "Licensed under GPL-3.0": "GPL-3.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
}


@pytest.mark.parametrize("text", STATED)
def test_short_statement(text):
    assert [found[2] for found in licenses.notices(f"Some words. {text}. And more.")] == [STATED[text]]


@pytest.mark.parametrize(("name", "text"), [(name, text) for name, text, _ in licenses.WORDINGS])
def test_own_wording_is_exact(name, text):
    (found,) = licenses.notices(text)
    assert (found[2], found[4]) == (name, "")


@pytest.mark.parametrize("text", ["This is not licensed under the MIT License.", "It is no longer released under the ISC License.", "The permission to use it."])
def test_no_notice(text):
    assert licenses.notices(text) == []
