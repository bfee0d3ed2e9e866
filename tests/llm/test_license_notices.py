"""License notices wrapped over lines as they are published, inside made-up text."""

from __future__ import annotations

import textwrap

import pytest

from collision_analytics.llm import license_scan

NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


@pytest.mark.parametrize("before", [0, 50, 100])
def test_wrapped_notices_get_their_label_alone(spark, before):
    opening = "\n".join(textwrap.wrap("tuba " * before, 70))
    texts = [(f"{label} 1", f"{opening}\n{text}\nkori") for label, text in NOTICES.items()]
    for label, text in NOTICES.items():
        texts.append((f"{label} 2", "\n".join(f" * {line}" for line in textwrap.wrap(text, 40))))
    rows = license_scan.scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.all_labels, row.score >= 0.8) == ([row.doc_id.split()[0]], True), row.doc_id


def test_long_templates_are_found_wherever_they_stand(spark):
    template = " ".join(f"term{k}x" for k in range(200)).translate(str.maketrans("0123456789", "abcdefghij"))
    texts = [f"{'before ' * lead}{template}{' after' * 90}" for lead in (0, 1, 63, 130, 199, 200, 333)] + ["before " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.match_templates(rows, {"long": template}, threshold=1.0)
    assert {r.doc_id for r in found.collect()} == set(range(7))
