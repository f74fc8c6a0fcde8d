"""Test the corpus jobs on the smallest dataset, and the pipeline on a corpus with known quality issues."""

import html
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.llm import jobs, jobs_sql
from kerbline.llm.pieces import load_vocabulary
from tests.llm.texts import generate_junk_text, generate_prose, values
from tests.support import assert_rows_equal, assert_tables_equal


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def checksum(value):
    return zlib.crc32(str(value).encode())


@pytest.fixture(scope="module")
def docs(data_dir):
    return read(data_dir, "documents").sort_by("doc_id").to_pandas()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.deduplicate_lines, jobs_sql.LINE_DEDUP_SQL),
        (jobs.group_similar_documents, jobs_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["lines", "classes"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        conn.register("documents", read(data_dir, "documents"))
        assert_tables_equal(job(spark, data_dir), conn.sql(sql).to_arrow_table())


def test_manifest_matches_written_shards(spark, data_dir, docs, tmp_path):
    manifest = jobs.shard_documents(spark, data_dir, out_dir=str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert sorted(row["text"] for row in written_rows) == sorted(docs.text)
    assert_rows_equal(
        manifest,
        (
            (
                row["doc_id"],
                len(row["text"].encode()) + 16,
                checksum(row["text"]),
                "rows",
            )
            + (row["shard"], row["slot"], None)
            for row in written_rows
        ),
    )


def test_predicts_quality_on_held_out_documents(spark, data_dir):
    predictions = jobs.score_document_quality(spark, data_dir).toPandas()
    assert list(predictions.held_out) == [
        checksum(doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert list(predictions.predicted) == list(predictions.score >= 0.3)
    test_set = predictions[predictions.held_out].merge(
        read(data_dir, "labels").to_pandas()
    )
    assert (test_set.predicted == test_set.quality).mean() > 0.95


def test_predicts_language_on_held_out_documents(spark, data_dir, docs):
    predictions = (
        jobs.identify_document_languages(spark, data_dir).toPandas().merge(docs)
    )
    assert list(predictions.held_out) == [
        checksum(doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_token_counts_and_ids_match_tokenizer(spark, data_dir, docs):
    expected = load_vocabulary(spark).processor.encode(list(docs.text))
    assert values(jobs.encode_documents(spark, data_dir), "token_ids") == expected
    assert values(jobs.count_document_tokens(spark, data_dir), "n_tokens") == [
        *map(len, expected)
    ]


def test_identical_texts_have_identical_fingerprints(spark, data_dir, docs):
    hashes = map(tuple, values(jobs.fingerprint_documents(spark, data_dir), "hashes"))
    assert (
        len(set(zip(docs.text, hashes, strict=True))) == docs.text.nunique() < len(docs)
    )


def test_extracts_article_text_from_pages(spark, data_dir):
    expected = []
    for page in read(data_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.extract_page_texts(spark, data_dir), expected)


def test_flags_only_documents_containing_benchmark_items(spark, data_dir, docs):
    items = read(data_dir, "benchmark")["text"].to_pylist()
    expected_flags = [any(item in text for item in items) for text in docs.text]
    assert any(expected_flags)
    assert (
        values(jobs.flag_contaminated_documents(spark, data_dir), "contaminated")
        == expected_flags
    )


def write_corpus(out_dir, documents, labels, benchmark_items):
    def write_table(name, **columns):
        column_types = {
            column: pa.string() if column == "text" else pa.int64()
            for column in columns
        }
        pq.write_table(
            pa.table(columns, schema=pa.schema(column_types)),
            out_dir / f"{name}.parquet",
        )

    ids = [doc_id for doc_id, _ in documents]
    texts = [text for _, text in documents]
    lengths = [len(text) if text else None for text in texts]
    extra_columns = dict.fromkeys(("score", "row", "n_dropped", "id"), ids)
    write_table("documents", doc_id=ids, text=texts, n_chars=lengths, **extra_columns)
    write_table("labels", doc_id=list(labels), quality=list(labels.values()))
    write_table(
        "benchmark", item_id=list(range(len(benchmark_items))), text=benchmark_items
    )
    return str(out_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = generate_prose(200, 12)
    benchmark_item = generate_prose(201, 40)
    clean_docs = {n: generate_prose(n) for n in range(30)} | {
        30: generate_prose(30, 50_000),
        31: None,
        32: "",
    }
    documents = [
        *clean_docs.items(),
        (0, clean_docs[0]),
        *((n, generate_junk_text(n)) for n in range(40, 55)),
        *((n, f"{generate_prose(n)}\n{boilerplate}") for n in (60, 61, 62)),
        *((n, generate_prose(70)) for n in (70, 71, 72)),
        (80, f"{clean_docs[1]} more"),
        (90, f"{generate_prose(90)} {benchmark_item}"),
    ]
    labels = dict.fromkeys(clean_docs, 1) | dict.fromkeys(range(40, 55), 0)
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, labels, [benchmark_item, None])
    )
    expected_docs = clean_docs | {
        60: generate_prose(60),
        61: generate_prose(61),
        62: f"{generate_prose(62)}\n{boilerplate}",
        72: generate_prose(70),
    }
    encode = load_vocabulary(spark).processor.encode
    assert_rows_equal(
        result.select(
            "doc_id", "score", "row", "n_dropped", "n_chars", "token_ids", "round_trip"
        ),
        (
            (n, n, n, n, len(text) if text else None, encode(text or ""), True)
            for n, text in expected_docs.items()
        ),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])), []
    )
