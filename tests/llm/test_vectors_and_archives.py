"""Embedding groups against all pairs, and archives against what was written. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from candela.llm.embeddings import embedding_groups
from candela.llm.warc import HTTP, MAGIC, read_archives, write_archives


def test_embedding_groups(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    rows = np.concatenate([base, base, base + 0.1 * rng.standard_normal(base.shape), base[:1] + 0.05 * rng.standard_normal((300, 32))])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf")] * 32]
    values = [*rows.tolist(), *odd]
    got = embedding_groups(spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in range(10):
        label = np.array([label[row].min() for row in near])
    n = len(rows)
    links, expected = np.array([r["n_links"] for r in got[:n]]), near.sum(1) - 1
    assert (links <= expected).all()
    assert links.sum() >= 0.99 * expected.sum()
    assert np.mean([r["component_id"] == c for r, c in zip(got[:n], label, strict=True)]) > 0.99
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in got[n:]] == [(0, n + i, True) for i in range(len(odd))]
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.fixture
def split_bytes(spark):
    """Sets how long a task's byte range is, for one test."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_archives_round_trip(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    long = "".join(rng.choices("abc ä<>", k=5000))
    html = [None, "", "short", "short", long, long, long, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, *["".join(rng.choices("abcdef", k=3000)) for _ in range(20)]]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.org/{i}\n", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), f"{tmp_path}/archives")
    last = {h: i for i, h in enumerate(html)}
    for size in ("1m", "2k"):
        split_bytes(size)
        rows = read_archives(spark, f"{tmp_path}/archives").orderBy("page_id").collect()
        assert [r["page_id"] for r in rows] == list(range(len(html)))
        for r, text in zip(rows, html, strict=True):
            body = (text or "").encode()
            revisit = len(body) >= 1000 and last[text] != r["page_id"]
            assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
            assert (r["record_type"], r["refers_to"]) == (("revisit", last[text]) if revisit else ("response", None))
            assert revisit or bytes(r["payload"]) == body


def test_magic_numbers_inside_a_member(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    body = rng.randbytes(3000) + MAGIC + rng.randbytes(20_000) + MAGIC + b"\0" + rng.randbytes(100)
    with open(tmp_path / "made-up.warc", "wb") as file:
        for i in range(12):
            head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(HTTP + body)}\r\n\r\n".encode()
            packer = zlib.compressobj(0, zlib.DEFLATED, 31)
            file.write(packer.compress(head + HTTP + body + b"\r\n\r\n") + packer.flush())
    for size in ("1m", "30k", "1k"):
        split_bytes(size)
        rows = read_archives(spark, str(tmp_path)).collect()
        assert sorted(r["page_id"] for r in rows) == list(range(12))
        assert all(bytes(r["payload"]) == body for r in rows)
