"""Image sync with a fake transport: fetched, missing and failed targets, then a resumed run."""

from __future__ import annotations

import os
import tempfile

from ratewise.sources import image_store


def test_sync_fetches_once_and_resumes(spark):
    scratch = tempfile.mkdtemp(prefix="ratewise-sync-")
    calls = os.path.join(scratch, "calls.log")
    store = os.path.join(scratch, "store")

    def transport(url, timeout):
        # Made-up servers for the test: one answers 200, one 404, one never answers.
        with open(calls, "a") as log:
            log.write(url + "\n")
        if url.endswith("ok.jpg"):
            return 200, b"\x89PNG fake bytes"
        if url.endswith("gone.jpg"):
            return 404, b""
        raise TimeoutError("no answer")

    targets = spark.createDataFrame(
        [("A.jpg", "A", "https://img.example.test/ok.jpg"), ("B.jpg", "B", "https://img.example.test/gone.jpg"),
         ("C.jpg", "C", "https://img.example.test/slow.jpg"), ("D.png", "D", "https://img.example.test/d.png")],
        image_store.STATUS_SCHEMA.rsplit(",", 1)[0])
    stored = spark.createDataFrame([("file:/elsewhere/D.png",)], "path string")
    first = image_store.sync(targets, stored, store, os.path.join(scratch, "s1"), transport)
    assert {r["file_name"]: r["status"] for r in first.collect()} == {
        "A.jpg": "fetched", "B.jpg": "missing", "C.jpg": "failed", "D.png": "present"}
    with open(os.path.join(store, "A.jpg"), "rb") as f:
        assert f.read() == b"\x89PNG fake bytes"
    assert sorted(os.listdir(store)) == ["A.jpg"]
    first_calls = open(calls).read().split()
    assert first_calls.count("https://img.example.test/slow.jpg") == 6
    assert first_calls.count("https://img.example.test/ok.jpg") == 1

    os.remove(calls)
    stored2 = stored.unionByName(image_store.list_store(spark, store).select("path"))
    second = image_store.sync(targets, stored2, store, os.path.join(scratch, "s2"), transport)
    assert {r["file_name"]: r["status"] for r in second.collect()}["A.jpg"] == "present"
    again = set(open(calls).read().split())
    assert again == {"https://img.example.test/gone.jpg", "https://img.example.test/slow.jpg"}
    assert image_store.status_counts(second) == {"present": 2, "missing": 1, "failed": 1}
