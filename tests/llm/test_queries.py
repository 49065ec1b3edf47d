"""Tests for the built-in corpus queries and the pipeline, run on a recorded corpus."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from importlib import resources

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from railtally.llm import queries
from railtally.llm.jaccard_join import Similarity
from railtally.scratch import materialize
from tests import brute_force
from tests.llm.corpus import collect_by_id, documents, with_dummy_columns
from tests.llm.test_jaccard_join import brute_force_similar_pairs
from tests.llm.test_packing import assert_contiguous_sequences, tokenizer_path
from tests.llm.test_secret_scan import base_spans
from tests.support import row_multiset, create_df, records, table_rows


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in table_rows(data_dir, "documents")
    }


def read_toxic_labels(data_dir: str) -> dict[int, int]:
    return {row["doc_id"]: row["toxic"] for row in table_rows(data_dir, "labels")}


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.nearest_embeddings,
        queries.license_report,
        queries.source_mix,
    ],
)
def test_query_matches_reference_sql(spark, recorded, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{recorded}/{table}.parquet'"
        )
    expected = connection.sql(
        (resources.files("railtally.llm") / f"{query.__name__}.sql").read_text("utf-8")
    )

    assert row_multiset(query(spark, recorded), *expected.columns) == Counter(
        expected.fetchall()
    )


def test_default_mix_assigns_weights_in_source_order_with_nulls_last(spark):
    docs_df = create_df(
        spark, [(name,) for name in ["b", None, "a", "B", "é", "a"]], "source string"
    )

    assert queries.build_default_mix(docs_df).weights == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_secret_report_hashes_match_backtracking_reference(spark, recorded):
    results = collect_by_id(queries.secret_report(spark, recorded))

    assert sum(row["n_assign"] for row in results.values()) > 0
    for doc_id, text in read_document_texts(recorded).items():
        spans = base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            results[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert results[doc_id]["n_hex"] == sum(kind == "hex" for kind, *_ in spans)


def test_packed_pieces_match_tokenizer_with_near_optimal_sequence_count(
    spark, recorded
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = {
        (
            doc_id,
            start // 4096,
            start,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
        ): 1
        for doc_id, text in read_document_texts(recorded).items()
        for ids in [tokenizer.encode(text, add_special_tokens=False).ids + [1]]
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    }

    result_df = queries.packed_pieces(spark, recorded)

    assert (
        row_multiset(result_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        assert_contiguous_sequences(records(result_df), 4096)
        <= sum(piece[3] for piece in expected) / 4096 + 2
    )


def test_removes_duplicate_lines_regardless_of_length(spark, tmp_path):
    # The notice and the texts are synthetic test data.
    first_text = "Menu\nfirst story\nAll rights reserved"
    rows = [
        (1, first_text),
        (2, "Menu\nsecond story\nAll rights reserved"),
        (3, first_text),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    results = collect_by_id(queries.deduplicated_texts(spark, str(tmp_path)))

    assert [results[n]["text"] for n in (1, 2, 3)] == [first_text, "second story", ""]
    assert [results[n]["removed_chars"] for n in (1, 2, 3)] == [0, 25, len(first_text)]


def test_detects_toxicity_in_held_out_documents(spark, recorded):
    results = collect_by_id(queries.toxicity_scores(spark, recorded))
    labels = read_toxic_labels(recorded)

    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in results.items()
    )
    confusion_matrix = Counter(
        (toxic, results[n]["predicted"])
        for n, toxic in labels.items()
        if results[n]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


@pytest.mark.slow
def test_each_pipeline_stage_transforms_previous_stage_output(spark, recorded):
    docs_df = queries.read_table(spark, recorded, "documents")
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (None, "no id", "en", "src1", 5),
    ]
    edge_cases += [(-3, "twice", "en", None, 5)] * 2
    docs_df = with_dummy_columns(
        docs_df.filter("doc_id < 600").union(
            create_df(spark, edge_cases, docs_df.schema)
        ),
        "score size doc taken",
    )
    results = [records(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        assert list(results[-1][0]) == list(results[0][0])
        results.append(records(docs_df := materialize(stage(spark, docs_df, recorded))))
    input_rows, non_toxic, deduplicated, masked, mixed, packed = results

    labels = read_toxic_labels(recorded)
    counts_before, counts_after = (
        Counter(labels.get(row["doc_id"]) for row in rows)
        for rows in (input_rows, non_toxic)
    )
    assert (
        counts_after[1] <= 0.4 * counts_before[1]
        and counts_after[0] >= 0.98 * counts_before[0]
    )

    components = brute_force.connected_components(
        list(
            brute_force_similar_pairs([row["text"] for row in non_toxic], Similarity())
        )
    )
    canonical_ids = {
        min(non_toxic[n]["doc_id"] for n in components.get(index, [index]))
        for index in range(len(non_toxic))
    }
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        canonical_ids
    ) and len(deduplicated) < len(non_toxic)

    ids_with_secrets = {
        row["doc_id"] for row in deduplicated if base_spans(row["text"] or "")
    }
    changed = [row for row in masked if row not in deduplicated]
    assert (
        len(masked) == len(deduplicated)
        and {row["doc_id"] for row in changed} == ids_with_secrets != set()
    )
    assert all(
        not base_spans(row["text"]) and row["n_chars"] == len(row["text"])
        for row in changed
    )

    repeat_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        all(row in masked for row in mixed)
        and len(repeat_counts) < len(masked)
        and 1 < max(repeat_counts.values()) <= 3
    )

    assert (
        Counter(row["doc_id"] for row in packed if row["piece"] == 0) == repeat_counts
    )
    assert_contiguous_sequences(packed, 4096)


@pytest.mark.slow
def test_pipeline_handles_empty_corpus(spark, recorded, tmp_path):
    for table in ("documents", "labels"):
        queries.read_table(spark, recorded, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )

    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
