import random
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from dunlin.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CUE_MARKER_PATTERN,
    TEMPLATES,
    strip_cue_markers,
)
from dunlin.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    get_sorted_rows_with_id,
)

LICENSE_TEXTS = [(name, strip_cue_markers(text)) for name, text in TEMPLATES]

# Full license texts installed by Debian and its derivatives, keyed by file name.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    name: name
    for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
}
FULL_TEXT_LICENSES |= {
    name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
}
FULL_TEXT_LICENSES |= {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}


def bigrams(text):
    return frozenset(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("https", "http")))
    )


def strip_punctuation(text):
    """Remove line breaks and punctuation, except in version numbers, so the text forms a single segment."""
    return " ".join(re.findall(r"[^\W_]+(?:\.\d+)*", text))


def spelled(text):
    tokens = re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower())
    return f" {' '.join(token.removesuffix('.0') for token in tokens)} "


TEMPLATE_FEATURES = [
    (name, bigrams(text), list(map(spelled, re.findall(CUE_MARKER_PATTERN, text))))
    for name, text in TEMPLATES
]


def closest(passage):
    """Return the best (license, Dice coefficient) by brute force over templates whose cues all occur in the passage."""
    passage_bigrams = bigrams(passage)
    normalized = spelled(passage)
    candidates = (
        (name, template_bigrams)
        for name, template_bigrams, cues in TEMPLATE_FEATURES
        if all(map(normalized.__contains__, cues))
    )
    negated_dice, name = min(
        (
            -2
            * len(passage_bigrams & template_bigrams)
            / (len(passage_bigrams) + len(template_bigrams)),
            name,
        )
        for name, template_bigrams in candidates
    )
    return name, -negated_dice


def longest_wording(license):
    return max((text for name, text in LICENSE_TEXTS if name == license), key=len)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(6)
    # Without punctuation, the full text is the only candidate passage.
    stripped_texts = [strip_punctuation(text) for _, text in LICENSE_TEXTS]
    rows = list(
        enumerate(
            f"{apply_random_edits(rng, text, rng.randrange(3))} {prose(rng, rng.randrange(4))}"
            for text in stripped_texts
        )
    )
    matches = ((doc_id, *closest(text)) for doc_id, text in rows)
    expected = Counter(match for match in matches if match[-1] >= threshold)
    assert expected
    assert (
        collect_row_counts(
            find_license_matches(documents(spark, rows), threshold=threshold),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )


def test_detects_notices_at_any_position(spark):
    rng = random.Random(7)
    mit_text = textwrap.fill(" ".join(longest_wording("MIT").split()), 60)
    header = textwrap.indent(
        mit_text.replace("The above", "\n\nThe above"), "# ", lambda line: True
    )
    rows = [
        (1, f"{prose(rng, 20_000)}\nReleased under the MIT License."),
        (
            2,
            f"{prose(rng, 50)}. LICENSED UNDER CC BY-NC 4.0! {prose(rng, 50)}.\r\nAll rights reserved.\r\n",
        ),
        (3, f"# Copyright (c) 2020 Nobody\n#\n{header}\n\n{prose(rng, 400)}"),
        (4, "This work is licensed under the GNU General Public\nLicence, version 2."),
        (
            5,
            "Driving under a suspended license is an offence. The rights of all are reserved for later.",
        ),
        *make_edge_case_rows(),
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert actual.keys() == dict(get_sorted_rows_with_id(rows)).keys()
    assert {
        doc_id: row.licenses for doc_id, row in actual.items() if row.n_passages
    } == {
        1: ["MIT"],
        2: ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        3: ["MIT"],
        4: ["GPL-2.0"],
    }
    assert (actual[2].license, actual[2].dice) == ("CC-BY-NC-4.0", 1.0)
    assert tuple(actual[-5]) == (-5, None, None, [], 0)


def test_detects_multiline_notices_embedded_in_text(spark):
    rng = random.Random(8)
    notices = [
        (name, notice)
        for name, text in LICENSE_TEXTS
        if "\n" in text
        for notice in (
            text,
            " ".join(text.split()),
            textwrap.fill(text, 45),
            "\n\n".join(text.split()),
        )
    ]
    rows = list(
        enumerate(
            f"{prose(rng, 150)}\n{notice}\n{prose(rng, 3)}.\n{prose(rng, 150)}"
            for _, notice in notices
        )
    )
    expected = Counter(
        (doc_id, name, 1.0, 1, 1) for doc_id, (name, _) in enumerate(notices)
    )
    actual = scan_licenses(documents(spark, rows)).selectExpr(
        "* EXCEPT (licenses)", "size(licenses) AS n_licenses"
    )
    assert collect_row_counts(actual) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_compares_all_spans_of_lines_sentences_and_clauses(spark, threshold):
    rng, rows, expected = random.Random(9), [], set()
    for doc_id, (_, text) in enumerate(LICENSE_TEXTS[:20]):
        notice = textwrap.wrap(
            apply_random_edits(rng, strip_punctuation(text), doc_id % 3),
            rng.randrange(20, 70),
        )
        lines = [prose(rng, 200), prose(rng, 1), *notice, prose(rng, 2), prose(rng, 30)]
        lines = [line for line in lines for _ in range(rng.choice([1, 1, 1, 4]))]
        segments = [
            line + rng.choice(["\n", ". ", "!\r\n", "\n#\n", ", ", " - ", " ("])
            for line in lines
        ]
        rows.append((doc_id, "".join(segments)))
        for passage in (
            "".join(segments[start:end])
            for start, end in combinations(range(len(segments) + 1), 2)
        ):
            name, dice = closest(passage)
            if dice >= threshold:
                expected.add((doc_id, bigrams(passage), name, dice))
    actual = find_license_matches(documents(spark, rows), threshold=threshold).collect()
    assert expected
    assert {
        (row.doc_id, bigrams(row.passage), row.license, row.dice) for row in actual
    } == expected


def test_overlapping_passages_count_as_one_notice(spark):
    bsd, mit = map(longest_wording, ("BSD-3-Clause", "MIT"))
    # The copyright holder and the malformed notices are synthetic test data.
    rows = [
        (1, bsd.replace("the copyright holder", "Nobody Ltd")),
        (2, f"All rights reserved.\n{bsd}\nAlso released under the MIT License."),
        (3, mit.replace("\n", "\n" + "All rights reserved.\n" * 500, 1)),
        (4, "Released under the MIT License."),
        (4, "Released under the ISC License."),
    ]
    assert {
        row.doc_id: (row.licenses, row.n_passages)
        for row in scan_licenses(documents(spark, rows)).collect()
    } == {
        1: (["BSD-3-Clause"], 1),
        2: (["BSD-3-Clause", ALL_RIGHTS_RESERVED, "MIT"], 3),
        3: ([ALL_RIGHTS_RESERVED, "MIT"], 2),
        4: (["ISC", "MIT"], 2),
    }


def test_identifies_license_and_version_in_common_notices(spark):
    notices = {
        "This work is licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "License: MIT": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
        "Released under the ISC license (see COPYING).": "ISC",
        "Unless noted otherwise, text is available under CC BY-SA 3.0; other terms may apply.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 2.5 Generic License.": "CC-BY-ND-2.5",
        "Licensed under the GNU Lesser General Public License, version 3.0": "LGPL-3.0",
        "All rights reserved. Released under the New BSD Licence.": "BSD-3-Clause",
        # Negative cases: fictitious versions and licenses, and a mention that is not a license notice.
        "This work is licensed under the Apache License, Version 3.0": None,
        "This work is licensed under the GNU General Public License, version 2.7": None,
        "SPDX-License-Identifier: Nobody": None,
        "This project is licensed under the\nNobody License": None,
        "Our lawyer, who knows one text, the GNU General Public License, version 3, was away.": None,
    }
    actual = (
        scan_licenses(documents(spark, list(enumerate(notices))))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(notices, (row.license for row in actual))) == notices


@pytest.mark.skipif(
    not all((SYSTEM_LICENSE_DIR / name).exists() for name in FULL_TEXT_LICENSES),
    reason="no system licence texts",
)
def test_full_texts_match_only_their_own_license(spark):
    texts = [
        (SYSTEM_LICENSE_DIR / name).read_text("utf-8") for name in FULL_TEXT_LICENSES
    ]
    actual = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        (row.license, set(row.licenses) - {ALL_RIGHTS_RESERVED}) for row in actual
    ]
    assert detected == [(license, {license}) for license in FULL_TEXT_LICENSES.values()]


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        ("b", "for internal use only"),
        ("a", "For internal use only!"),
        ("no bigram", "only"),
    ]
    (actual,) = scan_licenses(
        documents(spark, [(1, "for internal use only")] * 2), templates
    ).collect()
    assert tuple(actual) == (1, "a", 1.0, ["a"], 1)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
