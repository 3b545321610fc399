"""Removal of repeated strings against a scan of all windows. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from larder.llm import suffix_dedup

LENGTH = suffix_dedup.LENGTH


def test_repeated_strings_match_a_scan(spark):
    draw = random.Random(9)
    text = lambda n: "".join(draw.choice("abcdé ñ\n") for _ in range(n))
    passage, line = text(320), "ab" * 150
    texts = {n: text(draw.randint(0, 900)) for n in range(12)}
    texts |= {12: text(50) + passage + text(40), 13: passage[:230] + text(300), 14: texts[3], 15: line, 16: "x" * 250, 17: None, 18: "", 19: text(60_000)}
    data = {key: (value or "").encode() for key, value in texts.items()}
    seen = Counter(value[i : i + LENGTH] for value in data.values() for i in range(len(value) - LENGTH + 1))
    expected = {}
    for key, value in data.items():
        gone = [False] * len(value)
        for i in range(len(value) - LENGTH + 1):
            if seen[value[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected[key] = (len(value), sum(gone), runs, bytes(b for b, g in zip(value, gone, strict=True) if not g))
    found = suffix_dedup.drop_repeated_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
