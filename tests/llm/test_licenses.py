import random
import textwrap

from fleetpulse.llm.license_texts import NAMES, NOTICES
from fleetpulse.llm.licenses import find_licenses

SCHEMA = "doc_id long, text string, license int"


def found(spark, texts):
    frame = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], SCHEMA)
    return {(r.doc_id, r.license): r for r in find_licenses(frame).collect()}


def test_names_and_notices_are_found_in_other_text(spark):
    pick = random.Random(1)
    prose = lambda: " ".join(pick.choices(["river", "stone", "of", "the", "walks", "slowly."], k=200))
    wanted = [(name, text) for name, texts in NAMES.items() for text in texts] + list(NOTICES.items())
    wrapped = [text if n % 2 else textwrap.fill(text, 70) for n, (_, text) in enumerate(wanted)]
    texts = [f"{prose()}\nThis work is under: {text}\n{prose()}" for text in wrapped]
    got = found(spark, texts)
    for number, (name, text) in enumerate(wanted):
        row = got[number, name]
        assert row.n_changes == 0 and row.saved > 0
        assert text.split()[-1] in texts[number][row.block_start:row.block_end]
    names = [{license for doc, license in got if doc == n} for n in range(len(NAMES) and sum(map(len, NAMES.values())))]
    assert all(len(found_names) == 1 for found_names in names)


def test_notice_among_sentences_that_share_its_words(spark):
    # Made-up sentences that speak of licences on both sides of a changed notice.
    around = "The software licence of any person is a notice. Permission to sell copies is granted. " * 200
    changed = NOTICES["MIT"].replace("free of charge", "free of any charge").replace("Permission is", "Permission was", 1)
    got = found(spark, [f"{around}{changed} {around}"])
    assert got[0, "MIT"].n_changes == 3 and "+any" in got[0, "MIT"].changes.split()


def test_changed_words_are_listed_and_other_versions_refused(spark):
    changed = NOTICES["MIT"].replace("free of charge", "free of any charge").replace("merge, ", "")
    texts = [changed, "GNU General Public License, version 1", "CC BY 3.0", "A license to fish.", "", None, "x" * 5000,
             "Released under the MIT License.", NOTICES["MPL-2.0"].replace("2.0", "3.0")]
    got = found(spark, texts)
    assert set(got) == {(0, "MIT"), (7, "MIT")}
    assert sorted(got[0, "MIT"].changes.split()) == ["+any", "-merge"]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_names_and_notices_in_long_text_without_breaks(spark):
    pick = random.Random(4)
    prose = lambda: " ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(2, 9))) for _ in range(4000))
    got = found(spark, [f"{prose()} under the MIT License {prose()}", f"{prose()} {NOTICES['MIT'].lower().replace('. ', ' ')} {prose()}"])
    assert set(got) == {(0, "MIT"), (1, "MIT")}


def test_spdx_expressions_and_usual_short_names(spark):
    texts = {"// SPDX-License-Identifier: GPL-2.0-only": {"GPL-2.0"}, "# SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
             "SPDX-License-Identifier: MIT OR Apache-2.0\nint main;": {"MIT", "Apache-2.0"},
             "SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-3.0-or-later": {"MIT", "BSD-3-Clause", "GPL-3.0"},
             "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT": {"GPL-2.0", "MIT"},
             "It is free under the GNU GPL v3.": {"GPL-3.0"}, "Mozilla Public License 2.0 applies.": {"MPL-2.0"}, "A licence, MIT or Apache-2.0?": set()}
    got = found(spark, list(texts))
    assert [{name for doc, name in got if doc == number} for number in range(len(texts))] == list(texts.values())


def test_similar_notices_are_told_apart(spark):
    names = ["AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "GPL-2.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause"]
    assert set(found(spark, [NOTICES[name] for name in names])) == set(enumerate(names))
