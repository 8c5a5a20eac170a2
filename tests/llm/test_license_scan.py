"""License notices against a word-by-word search over small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from cinelytics.llm.license_scan import BASE, BASE_PHRASES, SENTENCES, SPELLINGS, confidence, license_notices, rules


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in BASE_PHRASES.items():
        want = phrase.split()
        found += [(i, i + len(want), BASE, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    return len(words), sorted(found)


def test_base_phrases_match_a_search_by_words(spark):
    # All texts are made up for the test.
    pick = random.Random(2)
    bits = ["CC", "by", "-", "all", "Rights", "reserved", "\n", "general", "public", "license", "é", "4.0", ",", "sa", "acc", "bye"]
    docs = [(None, None), (1, ""), (1, ""), (2, "CC-BY"), (3, "cc by cc by, all (rights) reserved"), (4, "accc by")]
    docs += [(i, " ".join(pick.choice(bits) for _ in range(pick.randint(1, 400)))) for i in range(5, 80)]
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id or -1, r.n_words, [tuple(n) for n in r.notices if n.kind == BASE]) for r in rows), key=repr)
    assert got == sorted(((i or -1, *places(t)) for i, t in docs), key=repr)


def test_stronger_notice_hides_what_lies_inside_it(spark):
    docs = [
        (1, "Code is licensed under the Apache License, Version 2.0, and docs use the Apache License."),
        (2, "MIT License. Copyright (c) 2021 Somebody"),
        (3, "nothing here"),
    ]
    table = license_notices(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = {r.doc_id: r for r in table.withColumn("score", confidence(F.col("notices"))).collect()}
    assert [(n.kind, n.label) for n in rows[1].notices] == [(1, "apache"), (3, "apache")]
    assert [(n.kind, n.label) for n in rows[2].notices] == [(3, "mit"), (1, "copyright")]
    assert [rows[i].score for i in (1, 2, 3)] == [1.0, 1.0, 0.0]
    assert len(rules()) > 190


# One text for each rule, in the rules' order.
SPELLED = (
    "GPLv3", "LGPLv2.1", "GNU Lesser GPL", "AGPLv3", "GFDL", "Apache 2.0", "ASL 2.0", "MIT licensed", "license: MIT", "MIT-style license",
    "BSD 2-Clause License", "2-clause BSD", "FreeBSD License", "BSD 3-Clause License", "3-clause BSD", "BSD-4-Clause", "BSD-style license",
    "ISC licensed", "MPL-2.0", "EPL-1.0", "EUPL 1.2", "CDDL-1.0", "Artistic-2.0", "Boost License", "BSL-1.0", "PSF License", "SIL OFL 1.1",
    "ODbL", "MS-PL", "Ms-RL", "Server Side Public License", "Business Source License",
)
SENTENCE_TEXTS = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software",
    "Redistribution and use in source and binary forms, with or without modification",
    "Redistributions of source code must retain the above copyright notice",
    "Redistributions in binary form must reproduce the above copyright notice",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    "All advertising materials mentioning features or use of this software must display",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee",
    "you may not use this file except in compliance with the License.",
    "http://www.apache.org/licenses/LICENSE-2.0",
    "This program is free software: you can redistribute it and/or modify it under",
    "Everyone is permitted to copy and distribute verbatim copies of this license document",
    "This library is free software; you can redistribute it and/or modify it under",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "The origin of this software must not be misrepresented",
    "This is free and unencumbered software released into the public domain.",
    "Do What The Fuck You Want To Public License",
    "and you think this stuff is worth it, you can buy me a beer in return",
    "The intent of this document is to state the conditions under which a Package may be copied",
    "software developed by the OpenSSL Project for use in the OpenSSL Toolkit",
    "https://creativecommons.org/publicdomain/zero/1.0/",
    "https://creativecommons.org/licenses/by-sa/4.0/",
    "The Software shall be used for Good, not Evil.",
)


def test_each_spelling_and_sentence_is_found(spark):
    assert len(SPELLED) == len(SPELLINGS) and len(SENTENCE_TEXTS) == len(SENTENCES)
    docs, want = [], {}
    for kind, texts, known in ((2, SPELLED, SPELLINGS), (1, SENTENCE_TEXTS, SENTENCES)):
        for text, (label, _, _) in zip(texts, known):
            want[len(docs)] = (kind, label)
            docs.append((len(docs), f"before {text} after"))
    for text, (label, _, _) in zip(SPELLED, SPELLINGS):
        if not text.startswith("license"):
            want[len(docs)] = (1, label)
            docs.append((len(docs), f"Released under the {text}."))
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {r.doc_id: {(n.kind, n.label) for n in r.notices} for r in rows}
    assert [(docs[i][1], want[i], found[i]) for i in want if want[i] not in found[i]] == []
