import re

from compare import assert_same_rows
from text_rows import store

from runledger.llm import queries
from runledger.llm.licences import LICENCE_NAMES_SQL, find_licences


def test_matches_sql(spark, small_folder, duck_small):
    found = queries.licence_notices(spark, small_folder).select("doc_id", "n_words", "n_base")
    assert_same_rows(found, duck_small, LICENCE_NAMES_SQL)


def test_places_and_notices(spark, tmp_path):
    texts = [
        "The MIT License. mit-license, MIT licenses", "general public\nlicense general public license", "general license public",
        "Permission is hereby granted, free of charge, to any person obtaining a copy", "Licensed under CC BY-NC 4.0.",
        "Licensed under the Apache License, Version 2.0. MIT license", "licensed under the license of the apache", None, "",
        "words of the public and of the general to use in source", "mit license " * 500,
    ]
    docs = store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)])
    rows = sorted(find_licences(docs).collect(), key=lambda r: r.doc_id)
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for r in rows:
        words = re.findall(r"[0-9a-z]+", (r.text or "").lower())
        at = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({k for _, k in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert [r.labels for r in rows][2:7] == ["", "mit", "cc-by-nc", "apache,apache-2.0,mit", ""]


def test_standard_notices(spark, tmp_path):
    """Made-up texts with the usual wording of licence headers."""
    fsf = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License"
    want = {
        fsf.format(""): "gpl,gpl-3.0", fsf.format("Lesser "): "gpl,lgpl", "This work is under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Text: CC BY 3.0": "cc-by", "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa", "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
        "sent to all, cc by mistake": "",
    }
    docs = store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(want)])
    assert {r.text: r.labels for r in find_licences(docs).collect()} == want


def test_odd_and_empty(odd_docs, no_docs):
    assert find_licences(odd_docs).count() == odd_docs.count()
    assert find_licences(no_docs).count() == 0
