"""Test the fill-in-the-middle transform against a per-document reference, and check that it round-trips exactly."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    run_reference_sql,
    frame,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
)
from verdigrid.llm import jobs
from verdigrid.llm.definitions import INFILLING_DIGESTS_SQL
from verdigrid.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text

UNIT_PATTERNS = {
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"[\s\S]",
    "line": r"[^\n]*\n|[^\n]+",
}


def brute_force(doc_id, text, unit, sentinels):
    text, digest = (
        text or "",
        hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if (
        not text
        or any(sentinel in text for sentinel in vars(sentinels).values())
        or draws[2] % 100 >= 90
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(segment) for segment in (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 20 else "psm"
    segments = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    output = (
        "".join(segments[:: -1 if form == "spm" else 1]) + sentinels.middle + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize(
    ("unit", "marks"),
    [
        ("token", Sentinels()),
        ("character", Sentinels()),
        ("line", Sentinels("«pre»", "«suf»", "«mid»")),
    ],
)
def test_edge_cases_match_brute_force_and_round_trip(spark, unit, marks):
    texts = [
        *make_edge_case_texts(),
        "a <P> b",
        "<M>",
        "x«suf»",
        "<<S<M<P",
        "P>S>M>",
        "@[`{AZaz",
        "one\ntwo\r\n\nthree\n",
        "é",
    ]
    rows = list(enumerate(texts * 30, -40))
    rows += [
        (None, "no id at all"),
        rows[44],
        (2**63 - 1, generate_text(1, 50)),
        (901, "\n".join([generate_text(2, 900)] * 400)),
    ]
    examples_df = fill_in_middle(frame(spark, rows), unit=unit, sentinels=marks)
    actual = examples_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), marks)
    ).collect()
    columns = (
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "restored",
    )
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        brute_force(*row, unit, marks) for row in rows
    )
    assert preserves_conflicting_columns(actual) and {row.form for row in actual} == {
        "plain",
        "psm",
        "spm",
    }


def test_respects_rates_and_seed_and_overwrites_existing_output_column(spark):
    documents_df = spark.range(400).selectExpr(
        "id AS doc_id", "'some words to cut up' AS text", "'mine' AS form"
    )
    first, second = (
        fill_in_middle(documents_df, 100, 100, seed).collect() for seed in (1, 2)
    )
    assert {row.form for row in first} == {"spm"} and first != second
    assert {row.form for row in fill_in_middle(documents_df, 0).collect()} == {"plain"}


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("||", "<s>", "<m>"), ("", "s", "m")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_empty_table(spark):
    assert fill_in_middle(frame(spark, [])).collect() == []


def test_job_matches_reference_sql_and_writes_examples(spark, tmp_path):
    actual = jobs.infilling_examples(
        spark, get_sample_dir(), f"{tmp_path}/examples"
    ).collect()
    assert sorted(map(tuple, actual)) == run_reference_sql(INFILLING_DIGESTS_SQL)
    assert (
        spark.read.parquet(f"{tmp_path}/examples")
        .where("startswith(output, '<P>')")
        .count()
        > len(actual) / 2
    )
