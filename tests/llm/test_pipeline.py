"""Test that each pipeline stage's output propagates to the next, using a synthetic corpus with injected defects."""

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    mutate_text,
    frame,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
)
from verdigrid.llm import jobs
from verdigrid.llm.mixing import build_cyclic_weights, mix_sources
from verdigrid.llm.staging import stored

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
FOOTER = "\nver on The ka"


def write_tables(spark, data_dir, rows, labels):
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 150) for n in range(60)}
    # These texts are deliberately corrupted for this test.
    corrupted_texts = {
        100 + n: generate_text(100 + n, 150).replace(" ", "$$$ ") for n in range(20)
    }
    duplicate_texts = {200: clean_texts[1], 201: mutate_text(clean_texts[2], 1, 1)}
    texts = (
        {n: text + FOOTER * (n % 2) for n, text in clean_texts.items()}
        | corrupted_texts
        | duplicate_texts
    )
    rows = [(n, text, ("a", "b", None)[n % 3], len(text)) for n, text in texts.items()]
    edge_case_rows = [
        (300 + n, text, "a", None) for n, text in enumerate(make_edge_case_texts())
    ] + [(None, generate_text(77, 150), "b", 0), rows[4]]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows + edge_case_rows,
        [(n, int(n in clean_texts)) for n in [*clean_texts, *corrupted_texts]],
    )

    docs_df = jobs.read_table(spark, data_dir, "documents")
    results = []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        # Re-inject edge-case rows so that every stage receives them, even if an earlier stage dropped them.
        input_df = (
            docs_df.unionByName(frame(spark, edge_case_rows[:3], DOCUMENTS_SCHEMA))
            if stage_index
            else docs_df
        )
        docs_df = stored(stage(spark, input_df, data_dir))
        results.append(docs_df.collect())
        assert stage_index == 4 or (
            docs_df.dtypes == input_df.dtypes
            and preserves_conflicting_columns(results[-1])
        )

    filtered, cleaned, deduplicated, mixed, encoded = results
    assert {
        row.doc_id for row in filtered
    } & texts.keys() == clean_texts.keys() | duplicate_texts.keys()
    assert len(cleaned) == len(filtered) + 3
    retained = sorted(
        (row.doc_id, row.text, row.n_chars)
        for row in deduplicated
        if row.doc_id in texts
    )
    assert retained == [(n, text, len(text)) for n, text in clean_texts.items()]
    assert (
        sum(row.source == "a" for row in mixed)
        > 3 * sum(row.source is None for row in mixed)
        > 0
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    assert len(encoded) == len(mixed) + 3 and all(row.lossless for row in encoded)
    encoded = [row for row in encoded if row.doc_id in clean_texts]
    assert all(
        reference_tokenizer.decode(row.ids) == clean_texts[row.doc_id]
        for row in encoded
    )
    assert (
        len({tuple(row.ids) for row in encoded})
        == len(encoded)
        > len({row.doc_id for row in encoded})
    )


def test_deduplicates_copies_and_preserves_long_text_and_mix_order(
    spark, tmp_path, spread
):
    texts = {
        n: "\n".join(generate_text(7 * n + line, 50) for line in range(3))
        for n in range(140)
    }
    texts |= {
        98: texts[5],
        99: texts[5],
        140: "\n".join(generate_text(1000 + line, 50) for line in range(700)),
    }
    rows = [(n, text, "b" if n < 100 else "a", len(text)) for n, text in texts.items()]
    data_dir = write_tables(spark, tmp_path, rows, [(n, 1) for n in texts])
    encoded = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.position
    )

    deduplicated_df = jobs.read_table(spark, data_dir, "documents").where(
        "doc_id NOT IN (98, 99)"
    )
    mixed_df = mix_sources(
        deduplicated_df, build_cyclic_weights(deduplicated_df, jobs.SOURCE_WEIGHTS)
    ).documents.orderBy("position")
    assert [(row.position, row.doc_id) for row in encoded] == list(
        enumerate(row.doc_id for row in mixed_df.collect())
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    assert all(
        reference_tokenizer.decode(row.ids) == texts[row.doc_id] for row in encoded
    )
    assert {row.doc_id for row in encoded} >= {5, 140}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
