"""Test per-site boilerplate removal against a brute-force reference."""

import time
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    make_edge_case_texts,
    uses_python_udf,
    get_sample_dir,
)
from verdigrid.llm import jobs
from verdigrid.llm.boilerplate import (
    MAX_RATIO,
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)


def brute_force(rows, max_ratio):
    def normalize(line):
        return line.replace("\t", " ").replace("\r", " ").strip(" ")

    distinct_pages = {(text, site) for _, text, site in rows}
    page_counts = Counter(site for _, site in distinct_pages)
    doc_freq = Counter(
        (site, line)
        for text, site in distinct_pages
        if text
        for line in {*map(normalize, text.split("\n"))} - {""}
    )
    for doc_id, text, site in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if (n := doc_freq[site, normalize(line)]) < 2
            or n / page_counts[site] <= max_ratio
        ]
        yield doc_id, text and "\n".join(content_lines), site, len(lines), len(
            lines
        ) - len(content_lines)


def test_edge_cases_match_brute_force(spark, small_limits):
    # On the large site, "ten" appears on exactly 25% of the 40 pages and is kept; "eleven" is dropped.
    rows = [
        (
            n,
            f"menu\nown {n}\n\n{'ten' * (n < 10)}\n{'eleven' * (n < 11)}\n menu\r",
            "large",
        )
        for n in range(40)
    ]
    rows += [
        (100 + n, f"ten\nmenu {n}\nmenu" if n else "ten", "small") for n in range(3)
    ]
    rows += [(200, "echo\n" * 50, "lone"), *[(201, "copy\nrow", None)] * 3]
    rows += [(None, "copy\nmine", None), (201, "x", None)]
    rows += [(300 + n, text, "odd") for n, text in enumerate(make_edge_case_texts())]
    rows += [
        (400 + n, "\n".join(f"line {line * (n + 1)}" for line in range(20_000)), "long")
        for n in range(3)
    ]
    result_df = remove_boilerplate(frame(spark, rows), 0.25)
    assert not uses_python_udf(result_df) and preserves_conflicting_columns(
        actual := result_df.collect()
    )
    actual = Counter(
        (row.doc_id, row.text, row.source, row.n_lines, row.n_dropped) for row in actual
    )
    assert actual == Counter(brute_force(rows, 0.25))
    assert actual[0, "own 0\n\nten", "large", 6, 3] and actual[100, "", "small", 1, 1]


def test_empty_table(spark):
    assert remove_boilerplate(frame(spark, [])).collect() == []


def test_extracts_host_and_visible_text(spark):
    html = '<html><script>a="</p>"</script><!-- <p>no --><P>One <b>bold</b> line<br>two</p> <div>3 &lt; 4</div></html>'
    # The username in this URL is fictitious.
    rows = [
        ("HTTPS://someone@Shop.Example.org:8080/a?b=//c", html),
        ("no address", ""),
        (None, None),
    ]
    pages_df = spark.createDataFrame(rows, "url STRING, html STRING")
    assert list(
        map(
            tuple,
            pages_df.select(
                extract_host(F.col("url")), extract_visible_text(F.col("html"))
            ).collect(),
        )
    ) == [
        ("shop.example.org", "One bold line\ntwo\n3 &lt; 4"),
        (None, ""),
        (None, None),
    ]


def test_default_ratio_applies_to_small_site_and_duplicate_pages_count_once(spark):
    rows = [
        (n, f"own {n}\n{'on two' * (n < 2)}\n{'on three' * (n < 3)}", "site")
        for n in range(40)
    ]
    duplicates = [(100 + n, rows[9][1], "site") for n in range(30)]
    texts = dict(
        remove_boilerplate(frame(spark, rows + duplicates))
        .select("doc_id", "text")
        .collect()
    )
    assert (texts[0], texts[9], texts[100]) == (
        "own 0\non two",
        "own 9\n\n",
        "own 9\n\n",
    )


def test_large_unclosed_markup_is_scanned_in_linear_time(spark):
    # These pages are deliberately malformed for this test.
    pages = [
        ("<p>seen" + open_tag * (2**20 // len(open_tag)),)
        for open_tag in ("<!-- x", "<script>", "<STYLE a")
    ]
    start_time = time.monotonic()
    actual = (
        spark.createDataFrame(pages, "html STRING")
        .select(extract_visible_text(F.col("html")))
        .collect()
    )
    assert actual == [("seen",)] * 3 and time.monotonic() - start_time < 30


def test_job_matches_brute_force(spark):
    pages_df = jobs.read_table(spark, get_sample_dir(), "pages")
    rows = pages_df.select(
        "page_id", extract_visible_text(F.col("html")), extract_host(F.col("url"))
    ).collect()
    cleaned_df = jobs.page_content(spark, get_sample_dir())
    actual = cleaned_df.select(
        "page_id", "text", "host", "n_lines", "n_dropped"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force(rows, MAX_RATIO))
    assert (
        0
        < sum(row.n_dropped for row in actual)
        < sum(row.n_lines for row in actual) / 2
    )
