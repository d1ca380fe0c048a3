"""Test the gradient-boosted trees and the quality classifier, including their held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from verdigrid.llm import jobs
from verdigrid.llm.kernels.boosted_trees import BoostedTrees, _find_best_splits
from verdigrid.llm.quality import (
    STATISTICS,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    binned = rng.integers(0, 20, (3, 400))
    node_ids = rng.integers(0, 4, 400)
    gradient = rng.normal(size=400)
    hessian = rng.uniform(0.05, 0.25, 400)

    def score_split(node_id, feature, threshold):
        child_masks = [
            (node_ids == node_id) & ((binned[feature] > threshold) == is_right)
            for is_right in (False, True)
        ]
        has_min_samples = min(map(np.sum, child_masks)) >= 2
        return has_min_samples * sum(
            gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)
            for mask in child_masks
        )

    expected = [
        max(
            product(range(3), range(20)), key=lambda split: score_split(node_id, *split)
        )
        for node_id in range(4)
    ]
    assert (
        list(zip(*_find_best_splits(binned, node_ids, 4, gradient, hessian)))
        == expected
    )


def test_trees_learn_feature_interaction_and_predict_matches_manual_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] * features[:, 1] > 0.1).astype(float)
    model = BoostedTrees.fit(features[:3000], labels[:3000], 100, 4, 0.2)
    assert np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.93

    margin = model.bias
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if features[0, feature[node]] > threshold[node] else 1)
        margin += leaf[node - len(feature)]
    assert model.predict(features[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_batched_statistics_match_per_text_statistics():
    texts = [
        "Go go go go.\nGo go go go.\n12",
        *make_edge_case_texts(),
        generate_text(1, 50),
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.allclose(
        batch_stats,
        np.vstack(
            [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
        ),
    )
    first_text_stats = dict(zip(STATISTICS, batch_stats[0]))
    names = (
        "commonest_word_share",
        "repeated_word_share",
        "repeated_line_share",
        "closed_line_share",
    )
    assert [first_text_stats[name] for name in names] == pytest.approx(
        [6 / 9, 6 / 9, 1 / 3, 2 / 3]
    )


def test_scoring_and_filtering_handle_edge_cases(spark):
    # The low-quality texts are deliberately corrupted for this test.
    texts = [
        (
            generate_text(seed, 60)
            if seed % 3
            else generate_text(seed, 60).replace(" ", "### ")
        )
        for seed in range(90)
    ]
    rows = [
        *enumerate([*texts, *make_edge_case_texts(), generate_text(1, 300_000)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(60)),
        (1, 1),
        (None, 0),
        (61, None),
        (999, 0),
    ]
    documents = frame(spark, rows)
    model = fit_quality_model(
        documents, frame(spark, labels, LABELS_SCHEMA), max_examples=50
    )
    scored = score_quality(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    filtered = filter_by_quality(documents, model, 0.3)
    assert filtered.columns == documents.columns and preserves_conflicting_columns(
        filtered := filtered.collect()
    )
    assert {row.doc_id for row in filtered} & set(range(90)) == {
        seed for seed in range(90) if seed % 3
    }


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(frame(spark, [(1, "text")]), model).collect()
    ] == [0.5]
    assert score_quality(frame(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored = sorted(jobs.quality_scores(spark, get_sample_dir()).collect())
    assert {
        row.doc_id for row in scored if row.held_out
    } & labels.keys() == held_out_ids
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored
                if row.doc_id in held_out_ids
            ]
        )
        >= 0.92
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    frame(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    jobs.read_table(spark, get_sample_dir(), "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == scored
