"""Test digest-based licence detection. The copyright holders and the custom licence are fictional."""

import textwrap

from jobsift.llm import licence_texts as known
from jobsift.llm.licence_texts import ALL_RIGHTS_RESERVED
from jobsift.llm.licences import (
    load_builtin_licences,
    licence_report,
    read_licence_folder,
    scan_licences,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python,
    documents,
    executed_plan,
    generate_text,
)
from tests.support import assert_rows, table_rows

BSD_3 = "\n\n".join([known.BSD_CONDITIONS, known.BSD_ENDORSEMENT, known.BSD_DISCLAIMER])
CASES = [
    (
        f"The MIT License (MIT)\n\nCopyright (c) 2021 Example Ltd.\n\n{known.MIT}\n",
        "MIT",
        "text",
    ),
    (
        textwrap.fill(
            known.MIT.upper().replace('"', "”").replace("SUBLICENSE", "sub-licence"), 40
        ),
        "MIT",
        "text",
    ),
    (
        f"© Example\r\nAll rights reserved.\r\n{BSD_3}".replace(
            "HOLDER", "OWNER"
        ).replace("\n2.", "\n *"),
        "BSD-3-Clause",
        "text",
    ),
    (
        f"{known.BSD_CONDITIONS}\n{known.BSD_DISCLAIMER}".replace(" and ", " & "),
        "BSD-2-Clause",
        "text",
    ),
    (
        textwrap.indent(f"Copyright 2020 Example\n\n{known.APACHE_HEADER}", "# ")
        + "\n\nimport os",
        "Apache-2.0",
        "paragraph",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;",
        "GPL-2.0-or-later",
        "line",
    ),
    ("Copyright 2020 Example. Released under the MIT licence.", "MIT", "text"),
    (
        f"All rights reserved.\n{LONG_TEXT}\nLicensed under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "line",
    ),
    (
        f"{generate_text(1, 30)}\n(c) 1999 Example. All Rights Reserved",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
    (known.MIT.replace("\n\n", " ").replace("free of charge", "for a fee"), None, None),
    (f"{generate_text(1, 30)}\n\n{known.BSD_DISCLAIMER}", None, None),
    ("This is not released under the MIT License.", None, None),
]
CORPUS_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_matching_ignores_formatting_but_not_wording(spark):
    result_df = scan_licences(
        documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)])
    )
    assert_no_python(result_df)
    assert "BroadcastHashJoin" in executed_plan(result_df)
    assert_rows(
        result_df.select("doc_id", "licence", "scope"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)],
    )


def test_identifies_every_builtin_licence(spark):
    licence_texts = known.get_known_licence_texts()
    result_df = scan_licences(
        documents(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(licence_texts)]
        )
    )
    assert_rows(
        result_df.select("doc_id", "licence"),
        [(doc_id, name) for doc_id, (name, _) in enumerate(licence_texts)],
    )


def test_corpus_notices_match_line_by_line_search(spark, sample_dir):
    def find_licences(text):
        return ",".join(
            sorted(
                {
                    CORPUS_NOTICES[line]
                    for line in text.split("\n")
                    if line in CORPUS_NOTICES
                }
            )
        )

    expected = [
        (row["doc_id"], find_licences(row["text"]))
        for row in table_rows(sample_dir, "documents")
    ]
    assert_rows(
        licence_report(spark, sample_dir).select("doc_id", "licences"), expected
    )


def test_scans_edge_case_rows_with_custom_licence_table(spark):
    custom_licences_df = spark.createDataFrame(
        [("House-1", generate_text(77, 70)), ("Blank", ""), ("Absent", None)],
        "licence string, text string",
    )
    result_df = scan_licences(
        documents(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS),
        load_builtin_licences(spark).union(custom_licences_df),
    )
    expected = [
        (doc_id, "House-1" if text == generate_text(77, 70) else None)
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert_rows(result_df.select("doc_id", "licence"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_long_licences_can_be_added_from_a_folder(spark, tmp_path):
    licence_text = "\n\n".join(generate_text(section, 200) for section in range(30))
    (tmp_path / "House 1.0+.txt").write_text(
        f"Copyright (c) <year> <owner>\n\n{licence_text}\n", "utf-8"
    )
    licences_df = load_builtin_licences(spark).union(
        read_licence_folder(spark, tmp_path)
    )
    texts = [
        f"© 2020 Example\n{licence_text.upper()}",
        known.MIT,
        generate_text("other", 200),
    ]
    assert_rows(
        scan_licences(documents(spark, list(enumerate(texts))), licences_df).select(
            "doc_id", "licence", "scope"
        ),
        [(0, "House 1.0+", "text"), (1, "MIT", "text"), (2, None, None)],
    )
