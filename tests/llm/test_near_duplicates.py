"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity of shingle sets."""

from collections import Counter
from itertools import combinations

import duckdb

from tests.llm.corpus import (
    mutate_text,
    frame,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    words_of,
)
from verdigrid.llm import jobs, near_duplicates
from verdigrid.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from verdigrid.llm.near_duplicates import near_duplicate_classes


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and set_a
            and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        ):
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, shingle_set in shingle_sets
    ]


def test_edge_cases_and_large_candidate_groups_match_brute_force(spark, small_limits):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 20_000)
    unique_words = [f"w{n}" for n in range(405)]
    # One candidate group straddles the similarity threshold, and the other shares only boilerplate.
    texts = [mutate_text(base_text, seed, seed % 8) for seed in range(7, 50)]
    texts += [
        f"{boilerplate} {generate_text(seed, 8 + seed % 20)}"
        for seed in range(100, 130)
    ]
    revisions = [generate_text(4, 200)]
    for seed in range(12):
        revisions.append(mutate_text(revisions[-1], seed, 4))
    # Sharing 300 of 400 shingles exactly meets the threshold; 299 of 400 falls below it.
    texts += [
        *revisions[::-1],
        " ".join(unique_words[:404]),
        " ".join(unique_words[:304]).upper(),
    ]
    texts += [
        "x ".join(unique_words[:405])[:-5],
        "x ".join(unique_words[:304])[:-5],
        long_text,
        mutate_text(long_text, 1, 300),
    ]
    rows = list(
        enumerate([*texts, *make_edge_case_texts(), *make_edge_case_texts()], -20)
    )
    rows += [
        (None, base_text),
        (900, generate_text(5, 50)),
        (900, generate_text(5, 50)),
        (900, generate_text(6, 50)),
        (901, generate_text(6, 50)),
    ]
    assert Counter(
        map(tuple, near_duplicate_classes(frame(spark, rows)).collect())
    ) == Counter(brute_force(rows))


def test_group_with_non_matching_first_document_skips_cross_block_comparison(
    spark, small_limits, monkeypatch
):
    # Lightly edited copies match the original, heavily edited ones match nothing, and the original has the highest id.
    base_text = " ".join(f"w{n}" for n in range(400))
    rows = list(
        enumerate(
            [
                *(
                    mutate_text(base_text, seed, 2 if seed % 2 else 32)
                    for seed in range(40)
                ),
                base_text,
            ]
        )
    )
    monkeypatch.setattr("verdigrid.llm.near_duplicates._links_across_blocks", None)
    assert Counter(
        map(tuple, near_duplicate_classes(frame(spark, rows)).collect())
    ) == Counter(brute_force(rows))


def test_comparison_cost_scales_linearly_with_revision_chain_length(spark, monkeypatch):
    def count_and_link(rows, matcher):
        compared_row_counts[-1] += (
            rows.count() if isinstance(matcher, near_duplicates._JaccardMatcher) else 0
        )
        return original_link_tiles(rows, matcher)

    original_link_tiles = near_duplicates._link_tiles
    compared_row_counts = []
    revisions = [generate_text(4, 200)]
    monkeypatch.setattr(near_duplicates, "_link_tiles", count_and_link)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    for length in (300, 1200):
        while len(revisions) < length:
            revisions.append(mutate_text(revisions[-1], len(revisions), 4))
        compared_row_counts.append(0)
        component_ids = (
            near_duplicate_classes(frame(spark, enumerate(revisions)))
            .select("component_id")
            .collect()
        )
        assert component_ids == [(0,)] * length
    assert compared_row_counts[1] <= 5 * compared_row_counts[0]


def test_empty_table(spark):
    assert near_duplicate_classes(frame(spark, [])).collect() == []


def test_job_matches_reference_sql(spark):
    sample_dir = get_sample_dir()
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert sorted(
        map(tuple, jobs.near_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)
    assert not all(is_canonical for *_, is_canonical in expected)
