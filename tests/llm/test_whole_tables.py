"""Small made-up tables with nulls, repeats and clashing columns through the archive, dedup, mixing and quality jobs."""

import base64
import hashlib

from pyspark.sql import functions as F

from gridload.llm.archive import archive_tables, archived_records, header_field, referred_key
from gridload.llm.exactdedup import exact_duplicates
from gridload.llm.mixing import mixed_documents


def test_archive_gives_back_every_record(spark):
    pages = [(3, "http://a", "é<html>"), (1, "http://b\r\nX: y", "é<html>"), (2, None, None), (5, "http://c", ""), (None, "http://d", "z"), (9, "u", "w" * 90_000)]
    headers, payloads = archive_tables(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html")
    assert payloads.count() == 4
    for (header,) in headers.select("header").collect():
        assert_valid_record(header)
    found = archived_records(headers, payloads).select(
        "*", header_field("WARC-Type").alias("type"), referred_key().alias("refers"), header_field("WARC-Payload-Digest").alias("digest")
    ).collect()
    assert {r.key: (r.type, r.refers) for r in found} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), None: ("response", None), 9: ("response", None)
    }
    bodies = {key: (html or "").encode() for key, _, html in pages}
    for r in found:
        assert bytes(r.payload) == bodies[r.key]
        assert r.digest == "sha1:" + base64.b32encode(hashlib.sha1(bodies[r.key]).digest()).decode()
        body = bodies[r.key] if r.type == "response" else b""
        assert bytes(r.record) == r.header.encode() + body + b"\r\n\r\n"


def assert_valid_record(header):
    """The named fields that WARC/1.1 asks of a record, read line by line."""
    version, *lines = header.removesuffix("\r\n\r\n").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type", "WARC-Target-URI"} <= fields.keys()
    assert fields["WARC-Record-ID"][0] + fields["WARC-Record-ID"][-1] == "<>"
    if fields["WARC-Type"] == "revisit":
        assert fields["WARC-Profile"].endswith("/revisit/identical-payload-digest") and "WARC-Refers-To" in fields


def test_exact_duplicates(spark):
    texts = {1: "a", 2: "a ", 3: "a", 4: None, 5: "", 6: "long " * 20_000, 7: "long " * 20_000, 8: "A"}
    rows = [(i, t, "x") for i, t in texts.items()]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), owners=3).collect()
    for r in found:
        group = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert len(found) == len(rows)
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mix_meets_budgets_and_passes_shortages_to_siblings(spark):
    sizes = {("x", "big"): 400, ("x", "tiny"): 5, ("y", None): 100}
    rows = [(n, "w " * 10, a, b) for n, (a, b) in enumerate(path for path, count in sizes.items() for _ in range(count))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, top string, source string")
    levels = {"top": F.col("top"), "source": F.col("source")}
    weights = {"x": 1.0, "y": 1.0, "x/big": 1.0, "x/tiny": 1.0}
    mixed = mixed_documents(frame, levels, weights, max_epochs=2, total_tokens=3_000)
    tokens = {(r.top, r.source): r["count"] * 10 for r in mixed.groupBy("document.top", "document.source").count().collect()}
    # The tiny source can give 100 tokens of its 750; its sibling takes over the other 650.
    assert tokens == {("x", "tiny"): 100, ("x", "big"): 1_400, ("y", None): 1_500}
    assert mixed_documents(frame.limit(0), levels, weights).count() == 0


def test_mix_equals_a_plain_count(spark):
    # Made-up sources of one-word documents: the budget of each is worked out by filling up its siblings in turn.
    sizes = {("a", "p"): 300, ("a", "q"): 30, ("a", "r"): 3, ("b", "p"): 50, ("b", "s"): 200}
    rows = [(n, "w", a, b, 1) for n, (a, b) in enumerate(path for path, count in sizes.items() for _ in range(count))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, top string, source string, epoch int")
    weights = {"a": 1.0, "b": 2.0} | {"/".join(path): 1.0 for path in sizes}
    mixed = mixed_documents(frame, {"top": F.col("top"), "source": F.col("source")}, weights, max_epochs=3, total_tokens=1_200)

    def shared(budget, capacities):
        left, open_nodes, out = budget, sorted(capacities, key=capacities.get), {}
        for at, node in enumerate(open_nodes):
            out[node] = min(capacities[node], left / (len(open_nodes) - at))
            left -= out[node]
        return out

    roof = {path: 3 * count for path, count in sizes.items()}
    # "b" can use 750 of its 800 tokens; "a" takes the other 50 over.
    want = shared(450, {path: n for path, n in roof.items() if path[0] == "a"}) | shared(750, {path: n for path, n in roof.items() if path[0] == "b"})
    found = {(r.top, r.source): r["count"] for r in mixed.groupBy("document.top", "document.source").count().collect()}
    assert found.keys() == want.keys() and all(abs(found[path] - want[path]) <= 1 for path in want)
    times = mixed.groupBy("document.doc_id").agg(F.count("*").alias("n"), F.countDistinct("epoch").alias("epochs"))
    assert times.where("n != epochs or n > 3").isEmpty()
