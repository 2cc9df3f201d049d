"""Rows of number tables are no boilerplate; the rows are made up for the test."""

from __future__ import annotations

from candela.llm import lines


def test_rows_of_number_tables_stay(spark):
    texts = [f"table {name}\n{i}1 {i}2 {i}3 {i}4\n| {i}5 | {i}6 |\nTotal {i}7 {i}8\nPage {i} of 9" for i, name in enumerate("abcdefg")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in lines.drop_recurring_lines(frame).orderBy("doc_id").collect()]
    assert got == [texts[0], *[t.rpartition("\n")[0] for t in texts[1:]]]
