import gzip
import hashlib
import os

from vulnlake.llm.warc import parse_records, read_archives, write_archives

PAGES = [(5, "http://a/5", "x" * 100), (2, "http://a/2", "x" * 100), (9, "http://a/9", "x" * 100), (1, "http://a/1", "y" * 99), (3, "http://a/3", "y" * 99),
         (4, None, None), (6, "http://a/ \r\nWARC-Type: revisit", "é\r\n\r\nWARC/1.1\r\n" * 40), (7, "", ""), (8, "http://b", "z" * 3_000_000),
         (None, "http://n", "x" * 100), (11, "http://a/11", "rep" * 50), (11, "http://a/11", "rep" * 50)] + [(i, f"http://c/{i}", f"<p>{i}</p>" * 30) for i in range(20, 60)]


def written(spark, pages, folder, **options):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifest = write_archives(frame, folder, **options).toPandas()
    return spark.createDataFrame(manifest, "file string, records long, bytes long, sha256 string"), manifest


def test_round_trip_and_revisits(spark, scratch):
    manifest, listed = written(spark, PAGES, scratch + "/w", shards=4, roll_bytes=2000)
    assert len(listed) > 4 and sorted(os.listdir(scratch + "/w")) == sorted(listed.file)
    rows = read_archives(manifest, scratch + "/w").collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.record_type == "revisit" or r.payload == payload
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {5: 2, 9: 2, None: 2, 11: 11}


def test_files_are_the_same_in_every_run(spark, scratch):
    runs = [written(spark, PAGES, f"{scratch}/{i}", shards=3)[1].sort_values("file").values.tolist() for i in range(2)]
    assert runs[0] == runs[1]
    first = gzip.open(f"{scratch}/0/{runs[0][0][0]}").read()
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and first.endswith(b"\r\n\r\n")


def test_revisits_name_the_record_of_their_response(spark, scratch):
    _, listed = written(spark, PAGES, scratch + "/w", shard_bytes=50_000)
    assert len({name.split("-")[1] for name in listed.file}) > 8
    records = [head for name in listed.file for head, _ in parse_records(open(f"{scratch}/w/{name}", "rb"))]
    stored = {r["WARC-Record-ID"]: r for r in records if r["WARC-Type"] == "response"}
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert len(revisits) == 4 and all(stored[r["WARC-Refers-To"]]["Page-ID"] == r["Refers-To-Page-ID"] for r in revisits)
    assert len({r["WARC-Record-ID"] for r in records}) == len(records)


def test_empty_table(spark, scratch):
    manifest, listed = written(spark, [], scratch + "/w")
    assert len(listed) == 0 and read_archives(manifest, scratch + "/w").count() == 0
