"""Web archives and page extraction on small made-up pages."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from ledgerwatch.llm import archives, main_text
from ledgerwatch.session import fresh_folder

SCHEMA = "page_id long, url string, html string, text string"


def test_archives_round_trip(spark):
    pages = [(5, "http://a/é x", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b", None), (1, "u", ""), (7, "u", "long " * 50_000),
             (None, "http://none", "<p>same</p>"), (None, "http://none", "own\r\n\r\ntext")]
    table = spark.createDataFrame([(*p, "x") for p in pages], SCHEMA)
    written = archives.write_archives(table, fresh_folder(spark, "test-archives"), "2025-01-01T00:00:00Z")
    got = {(r.page_id, r.record_type, r.refers_to, (r.payload or b"").decode(), r.payload_bytes) for r in archives.read_archives(written).collect()}
    assert got == {(5, "revisit", 2, "", 11), (2, "response", None, "<p>same</p>", 11), (9, "revisit", 1, "", 0), (1, "response", None, "", 0),
                   (7, "response", None, "long " * 50_000, 250_000), (None, "revisit", 2, "", 11), (None, "response", None, "own\r\n\r\ntext", 11)}
    none = archives.write_archives(table.limit(0), fresh_folder(spark, "test-archives"), "2025-01-01T00:00:00Z")
    assert archives.read_archives(none).count() == 0


def test_members_are_located_with_and_without_zip64(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 100):  # a low limit makes the library write ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("a/b.txt", b"x" * 300)
            package.writestr("packed", b"y" * 300, zipfile.ZIP_DEFLATED)
            package.writestr("c", b"last")
        raw = out.getvalue()
        found = archives.members(lambda a, n: raw[a:a + n], len(raw))
        assert {k: raw[a:a + n] for k, (a, n) in found.items()} == {"a/b.txt": b"x" * 300, "c": b"last"}
    with pytest.raises(archives.DamagedArchive):
        archives.members(lambda a, n: b"no package"[a:a + n], 10)


# A made-up page: {0} opens the article, {1} closes it.
PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header><p>Site name</p></header><nav><ul><li><a href=x>Home</a>
<li><a href=y>News</a></ul></nav><div class="cookie notice">We use cookies on this page</div>{0}<h1>Head &amp; line</h1><p>First <b>bold
text</b> of the story, which goes on for some words.<p>Second&nbsp;part<br>of the story with many more words to read here.</p>
<script>var a = "<p>no</p>"</script>{1}<div id="comments"><p>Reader says something at length about this story, too.</p></div>
<form><p>Sign up</p></form><footer>Owner</footer></body></html>"""
STORY = "Head & line\nFirst bold text of the story, which goes on for some words.\nSecond part of the story with many more words to read here."


def test_main_text(spark):
    marked, unmarked = PAGE.format("<article>", "</article>"), PAGE.format("<div>", "</div>")
    training = spark.createDataFrame([(i, "u", marked, None) for i in range(20)] + [(99, "u", None, None)], SCHEMA)
    model = main_text.fit(training)
    odd = [(1, None, marked, "own"), (2, "u", unmarked, "own"), (3, "u", None, None), (4, "u", "", None), (5, "u", "<<p <div", None), (None, "u", marked, None)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert got[1] == got[2] == got[None] == STORY and got[3] == got[4] == ""
    assert main_text.extract(training.limit(0), main_text.fit(training.limit(0))).count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, data_dir).toPandas()
    assert 0 < rows.doc_id.nunique() < docs.count()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), data_dir).count() == 0
        assert stage(spark, docs.limit(0), data_dir).columns == docs.columns
