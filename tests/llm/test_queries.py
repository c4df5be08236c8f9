"""Test the corpus queries and pipeline on the sample tables."""

import random
import shutil
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from swipewatch.llm import queries, text
from swipewatch.sources.tables import table_path
from tests.llm.support import documents, prose
from tests.llm.test_simhash import fingerprint
from tests.support import assert_matches_sql, roc_auc, read_table_rows, collect_sorted


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}


def assert_one_row_per_document(result_df, docs, folds=None, fold=None):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    if folds:
        assert all(
            r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == fold) for r in rows
        )
    return rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact_copy_groups", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_checksums_and_token_counts_match_tokenizer_output(
    spark, data_dir, docs, tokenizer_file
):
    encode = Tokenizer.from_file(tokenizer_file).encode
    ids = {
        n: [*encode(doc["text"], add_special_tokens=False).ids, 1]
        for n, doc in docs.items()
    }
    chunks = queries.packed_chunks(spark, data_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_capacity = 2048 * len({chunk.sequence_id for chunk in chunks})
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(map(len, ids.values()))
        >= 0.99 * total_capacity
    )
    counts = assert_one_row_per_document(
        queries.document_token_counts(spark, data_dir), docs
    )
    assert all(row.n_tokens + 1 == len(ids[row.doc_id]) for row in counts)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, docs, folder, query, label, folds, fold
):
    rows = assert_one_row_per_document(query(spark, data_dir), docs, folds, fold)
    labels = {row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")}
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert fmean(row.predicted == labels[row.doc_id] for row in held_out_rows) > 0.95
    assert roc_auc((labels[row.doc_id], row.score) for row in held_out_rows) > 0.8

    shutil.copy(table_path(data_dir, "documents"), folder)
    flipped_label = expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.withColumn(label, flipped_label).write.parquet(
        table_path(folder, "labels")
    )
    assert sorted(query(spark, folder).collect()) == sorted(rows)


def test_predicts_language_of_held_out_documents(spark, data_dir, docs):
    rows = assert_one_row_per_document(
        queries.document_languages(spark, data_dir), docs, 4, 2
    )
    assert (
        fmean(row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out)
        > 0.98
    )


def test_fingerprints_are_hex_encoded(spark, data_dir, docs):
    rows = assert_one_row_per_document(
        queries.simhash_components(spark, data_dir), docs
    )
    for row in sorted(rows, key=lambda row: row.fingerprint)[::20]:
        assert row.fingerprint == f"{fingerprint(docs[row.doc_id]['text']):016x}"


def test_trigram_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir, docs):
    rows = assert_one_row_per_document(
        queries.language_model_scores(spark, data_dir), docs, 5, 1
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_mixture_samples_150_percent_of_corpus_size(spark, data_dir, docs):
    rows = assert_one_row_per_document(queries.source_mixture(spark, data_dir), docs)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), 0.005
    )


def test_pipeline_applies_every_stage(spark, data_dir, docs, tmp_path):
    chunks_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    filtered, exact_deduped, near_deduped, mixed = (
        spark.read.parquet(str(*tmp_path.glob(f"*/{name}"))).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        row.asDict() == docs[row.doc_id]
        for row in filtered + exact_deduped + near_deduped + mixed
    )
    filtered_ids = {row.doc_id for row in filtered}
    labels = read_table_rows(data_dir, "labels")
    assert (
        fmean((row["doc_id"] in filtered_ids) == row["quality"] for row in labels)
        > 0.98
    )
    assert {row.text: row.doc_id for row in sorted(filtered)} == {
        r.text: r.doc_id for r in exact_deduped
    }
    assert len(exact_deduped) == len({row.text for row in filtered}) < len(filtered)
    assert set(mixed) < set(near_deduped) <= set(exact_deduped)
    copies = Counter(row.doc_id for row in mixed)
    assert set(copies.values()) == {1, 2}
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(chunks_df.filter("start = 0"), "doc_id")
        )
        == copies
    )


def test_pipeline_runs_on_empty_tables(spark, data_dir, folder):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            table_path(folder, name)
        )
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, odd_docs, no_docs, name, stage
):
    oversized_text = (prose(random.Random(1), 1_000) + "\n") * (
        text.SLICE_BYTES // 5_000
    )
    # The invalid UTF-8 bytes are synthetic test data.
    invalid_utf8_df = spark.sql("SELECT 901L AS doc_id, string(X'61FF20C3') AS text")
    input_df = odd_docs
    for extra_df in (documents(spark, [(900, oversized_text)]), invalid_utf8_df):
        input_df = input_df.unionByName(extra_df, allowMissingColumns=True)
    result_df = stage(spark, input_df, data_dir)
    assert result_df.select("doc_id").collect()
    assert name == "packing" or result_df.dtypes == input_df.dtypes
    assert stage(spark, no_docs, data_dir).collect() == []
