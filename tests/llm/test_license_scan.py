from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.license_texts import TEMPLATES


def test_templates_are_found_with_their_spans(make_docs):
    rows, wanted = [], []
    for i, (name, text) in enumerate(TEMPLATES):
        text = " ".join(text.split())
        changed = text.replace("Software", "Program", 2) if len(text) > 200 else text
        rows.append((i, f"Été passé. {changed} More words follow here, é."))
        wanted.append((i, name, 11, 11 + len(changed.rstrip(".)"))))
    rows += [(90, None), (91, ""), (92, "The software is free of charge, subject to taste."), (93, "x " * 50_000)]
    found = scan_licenses(make_docs(rows)).collect()
    assert sorted((r["doc_id"], r["license"], r["start"], r["end"]) for r in found) == wanted
    assert all(0.8 <= r["coverage"] <= 1 for r in found)
    twice = make_docs([(1, "Released under the MIT License.\n" + "word " * 40 + "released under the mit license")] * 2)
    assert scan_licenses(twice).count() == 4 and scan_licenses(twice.limit(0)).isEmpty()


def test_every_notice_line_of_the_documents_is_found(documents):
    notices = [t for _, t in TEMPLATES if len(t) < 90]
    lines = {r["doc_id"]: sum(r["text"].count(n) for n in notices) for r in documents.collect() if r["text"]}
    found = scan_licenses(documents).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in found} == {i: n for i, n in lines.items() if n}


def test_variants_of_a_licence_are_told_apart(make_docs):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} "
           "License as published by the Free Software Foundation; either version {2} of the License, or (at your "
           "option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY "
           "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
    cc = "This work is licensed under a Creative Commons {} License."
    texts = [
        ("CC-BY-NC-ND-4.0", cc.format("Attribution-NonCommercial-NoDerivatives 4.0 International")),
        ("CC-BY-NC-ND-3.0", cc.format("Attribution-NonCommercial-NoDerivs 3.0 Unported")),
        ("CC-BY-SA-2.5", cc.format("Attribution-ShareAlike 2.5 Generic")), ("CC-BY-4.0", cc.format("Attribution 4.0 International")),
        ("CC-BY-NC-SA-3.0", "Licensed under CC BY-NC-SA 3.0."), ("GPL-2.0", gnu.format("library", "General Public", "2")),
        ("GPL-3.0", gnu.format("program", "General Public", "3")), ("LGPL-2.0", gnu.format("library", "Library General Public", "2")),
        ("LGPL-2.1", gnu.format("library", "Lesser General Public", "2.1")), ("LGPL-3.0", gnu.format("program", "Lesser General Public", "3")),
        ("AGPL-3.0", gnu.format("program", "Affero General Public", "3")), ("Apache-2.0", "Licensed under the Apache License 2.0"),
        ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."), (None, "Licensed under the Artistic License, Version 2.0."),
        (None, "Released under the BSD License."), (None, cc.format("Attribution-Non-Commercial 4.0 International"))]
    found = scan_licenses(make_docs([(i, f"Some words. {t} Others follow.") for i, (_, t) in enumerate(texts)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, n) for i, (n, _) in enumerate(texts) if n]
