from __future__ import annotations

import re

from cinemetry.llm.licenses import LICENSE_NOTICES, LICENSE_PHRASES, find_licenses, make_templates

from .conftest import ODD_TEXTS, made_up_text

TEXTS = [
    made_up_text(1, 300) + ". Released under the MIT-License, MIT license! " + made_up_text(2, 50),
    "Licensed under the Apache License, Version 2.0.",
    "General\nPublic\nLicense " + made_up_text(3, 90) + " general public licenses general public license",
    "mit " + made_up_text(4, 200) + " license",
    "license apache mit public general",
    "Permission is granted, free, to any person obtaining a copy of this very software, hereby charge of",
    *ODD_TEXTS,
]


def expected(text):
    """Every block compared with every template."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    templates = make_templates(LICENSE_PHRASES, LICENSE_NOTICES, 0.8)
    step = max(len(t.words) for t in templates)
    places, base, labels = set(), set(), set()
    for t in templates:
        wanted = [w.decode() for w in t.words]
        if t.phrase:
            at = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
            places.update(at)
            if at:
                base.add(t.label)
        else:
            for start in range(0, len(words), step):
                if len(set(wanted) & set(words[start : start + 2 * step])) >= 0.8 * len(set(wanted)):
                    labels.add(t.label)
    return len(words), sorted(places), sorted(base), sorted(base | labels)


def test_matches_comparison_of_all_blocks(frame):
    rows = {r.doc_id: r for r in find_licenses(frame(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.phrase_places, r.phrase_labels, r.labels) == expected(text), text
        assert r["extra.column"] == "kept" and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_similar_notices_are_told_apart(frame):
    around = made_up_text(5, 70)
    wanted = {
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "On the 2 nd day. Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "Licensed under CC BY-SA 3.0": ["cc-by-sa"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "Licensed under CC BY-ND 4.0": ["cc-by-nd"],
        "Text licensed under CC BY 4.0, images licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
        "Licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "Released under the Apache License": ["apache"],
        "Released under the terms of the MIT license": ["mit"],
        "Released under the Zope license": [],
        "Released under the Zope license. " + made_up_text(6, 12) + " at MIT": [],
        "Subject to the terms of the Eclipse Public License": [],
        "Subject to the terms of the Mozilla Public License": ["mpl"],
    }
    rows = {r.doc_id: r for r in find_licenses(frame([f"{around} {text}. {around}" for text in wanted])).collect()}
    assert {text: rows[i].labels for i, text in enumerate(wanted)} == wanted


def test_empty_table(frame):
    assert find_licenses(frame(["a"]).where("false")).count() == 0
