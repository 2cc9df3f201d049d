"""Texts with very many recurring lines, made up for the test."""

from __future__ import annotations

import time

from candela.llm.lines import drop_recurring_lines


def test_time_grows_with_the_lines_only(spark):
    shared = [f"shared footer number {'abcdefghij'[i % 10]}{chr(97 + i // 10 % 26)}{chr(97 + i // 260 % 26)}{chr(97 + i // 6760)} of the site" for i in range(40_000)]
    rows = [(d, "\n".join([f"opening words of page {chr(97 + d)} only", *shared])) for d in range(6)]
    start = time.perf_counter()
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert time.perf_counter() - start < 40
    assert found[0] == rows[0][1] and all(found[d] == rows[d][1].split("\n")[0] for d in range(1, 6))
