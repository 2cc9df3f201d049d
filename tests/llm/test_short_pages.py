"""Pages that are mostly boilerplate, and copies of whole pages, on texts made up for the tests."""

from __future__ import annotations

from candela.llm import lines

NOTICE = "Subscribe to our weekly letter for more stories like this one"


def kept(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in lines.drop_recurring_lines(frame).orderBy("doc_id").collect()]


def test_boilerplate_goes_from_short_pages(spark):
    own = [f"story {name}" for name in ("one", "two", "three", "four", "five", "six")]
    assert kept(spark, [f"{t}\n{NOTICE}" for t in own]) == [f"{own[0]}\n{NOTICE}", *own[1:]]


def test_copies_lose_boilerplate_but_keep_their_text(spark):
    own = [f"story {name}" for name in ("one", "two", "three", "four", "five")]
    copy = "The harbour was quiet when the last boat came in\nand nobody spoke"
    texts = [f"{t}\n{NOTICE}" for t in own] + [f"{copy}\n{NOTICE}"] * 6
    assert kept(spark, texts) == [texts[0], *own[1:], *[copy] * 6]
