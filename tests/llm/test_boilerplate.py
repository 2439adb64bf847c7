import time
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfprice.llm.boilerplate import (
    extract_host,
    strip_boilerplate,
    extract_visible_text,
)
from shelfprice.llm.jobs import strip_host_boilerplate, strip_source_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)


def strip(spark, rows, **kwargs):
    pages_df = create_documents_df(
        spark, [(n, text, "xx", site) for n, (site, text) in enumerate(rows)]
    )
    cleaned_df = strip_boilerplate(
        with_conflicting_columns(pages_df), "source", **kwargs
    )
    return cleaned_df.orderBy("doc_id").collect()


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_frequent_lines_per_site(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    rows = [
        ("a", "menu\n\none\nhalf"),
        ("a", "  menu\r\n\ntwo\nmenu\nhalf"),
        ("a", "menu"),
        ("a", "often\n\noften\noften"),
        ("b", "menu\nthree"),
        (None, "menu\nfoot"),
        (None, "four\nfoot"),
        (None, None),
    ]
    result = strip(spark, rows, max_share=0.5, min_pages=2)
    assert [(row.text, row.n_lines, row.n_dropped) for row in result] == [
        ("\none\nhalf", 4, 1),
        ("\ntwo\nhalf", 5, 2),
        ("", 1, 1),
        ("often\n\noften\noften", 4, 0),
        ("menu\nthree", 2, 0),
        ("menu", 2, 1),
        ("four", 2, 1),
        (None, 0, 0),
    ]
    assert {(row.lines, row.banned, row.hot_key, row["a.b"]) for row in result} == {
        ("extra",) * 4
    }


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "\n".join(map(str, range(50_000)))]
    result = strip(spark, [("a", text) for text in texts + ["copy"] * 5])
    assert [row.text for row in result] == texts + [""] * 5
    assert strip(spark, []) == []


def test_search_path_removes_exactly_the_frequent_lines(spark, monkeypatch):
    monkeypatch.setattr("shelfprice.llm.boilerplate.SCANNED_LINES", 0)
    sizes = [1, 2, 3, 7, 8, 9, 64]
    unique_texts = [
        "\n".join(f"line {n} of page {page}" for n in range(40)) for page in range(5)
    ]
    rows = [
        (str(n), "\n".join([*map(str, range(n)), text]))
        for n in sizes
        for text in unique_texts
    ]
    assert [row.text for row in strip(spark, rows)] == unique_texts * len(sizes)


def test_long_near_duplicate_pages_finish_within_time_limit(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    start_time = time.monotonic()
    result = strip(spark, [("a", f"{boilerplate}\npage {n}") for n in range(5)])
    assert [row.text for row in result] == [f"page {n}" for n in range(5)]
    assert time.monotonic() - start_time < 60


def test_extracts_host_and_visible_text(spark):
    html = '<script>a="</p>"</script><h1>Big</h1><!-- <p>no --><P class=x>a <b>bold</b> one<br>two'
    urls = ["HTTPS://me@Shop.Example.com:8080/a?b", "http://[::1]#x", "/relative", None]
    hosts = (extract_host(lit(url).cast("string")) for url in urls)
    result = spark.range(1).select(extract_visible_text(lit(html)), *hosts).first()
    assert result == ("Big\na bold one\ntwo", "shop.example.com", "[::1]", None, None)


def test_sample_documents_match_reference(spark, small_dir):
    rows = read_rows(small_dir, "documents")
    source_counts = Counter(row["source"] for row in rows)
    page_counts = Counter(
        (row["source"], line) for row in rows for line in {*row["text"].split("\n")}
    )
    boilerplate = {
        key
        for key, n in page_counts.items()
        if key[1] and n >= 5 and n / source_counts[key[0]] > 0.05
    }
    result = {
        row.doc_id: row.text
        for row in strip_source_boilerplate(spark, small_dir).collect()
    }
    assert boilerplate and len(result) == len(rows)
    for row in rows:
        lines = (
            line
            for line in row["text"].split("\n")
            if (row["source"], line) not in boilerplate
        )
        assert result[row["doc_id"]] == "\n".join(lines)


def test_strips_boilerplate_by_host_without_python_udfs(spark, tmp_path):
    hosts = ["Shop.example"] * 3 + ["shop.example"] * 3 + ["blog.example"]
    rows = [
        (n, f"http://{host}/{n}", f"<li>Home<p>page {n}")
        for n, host in enumerate(hosts)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    cleaned_df = strip_host_boilerplate(spark, str(tmp_path))
    texts = [row.text for row in sorted(cleaned_df.collect())]
    assert texts == [f"page {n}" for n in range(6)] + ["Home\npage 6"]
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
