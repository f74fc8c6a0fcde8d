import re

from kerbline.llm.corpus import read_corpus_table
from kerbline.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import make_documents_df, make_df, with_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan

NOTICE = "All rights are reserved"
RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def test_line_in_three_documents_is_kept_only_in_last(spark):
    short_line = "x" * 19
    accented_line = "É is no ascii letter at all"
    texts = [
        f"one\n{NOTICE}\n\n{short_line}\n{NOTICE}",
        f" \t{NOTICE.upper()}\x0b\r\n{short_line}\n{accented_line}\n",
        f"{NOTICE}\n{short_line}\n{NOTICE}\n{accented_line}",
        f"{accented_line.lower()}\n {NOTICE}",
        None,
        "",
    ]
    assert_rows_equal(
        drop_repeated_lines(make_documents_df(spark, texts)).select(*RESULT_COLUMNS),
        [
            (0, f"one\n\n{short_line}", 5, 2),
            (1, f"{short_line}\n{accented_line}\n", 4, 1),
            (2, texts[2], 4, 0),
            (3, texts[3], 2, 0),
            (4, "", 1, 0),
            (5, "", 1, 0),
        ],
    )


def test_duplicate_and_null_ids_do_not_increase_document_frequency(spark):
    rare_line = "Held by only two documents"
    both_lines = f"{NOTICE}\n{rare_line}"
    records = [
        *[(1, both_lines)] * 2,
        (1, f"{rare_line}\n{NOTICE}"),
        (None, both_lines),
        (2, both_lines),
        (3, NOTICE),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records), "n_lines", "lines"
    )
    deduped_df = drop_repeated_lines(df).select("doc_id", "kept_text", "lines")
    assert_rows_equal(
        deduped_df,
        [*((n, rare_line, "mine") for n in (1, 1, 1, None, 2)), (3, NOTICE, "mine")],
    )


def test_handles_hot_key_and_long_text_without_python_udfs(spark):
    texts = ["\n".join([NOTICE, "kept"] * 50_000), *[NOTICE] * 600]
    deduped_df = drop_repeated_lines(make_documents_df(spark, texts)).select(
        *RESULT_COLUMNS
    )
    emptied_rows = ((n, "", 1, 1) for n in range(1, 600))
    long_row = (0, "\n".join(["kept"] * 50_000), 100_000, 50_000)
    assert_rows_equal(deduped_df, [long_row, *emptied_rows, (600, NOTICE, 1, 0)])
    assert_rows_equal(deduped_df.where("kept_text LIKE 'kept%'"), [long_row])
    assert not re.search("Python|Arrow|Pandas", get_final_plan(deduped_df))


def test_preserves_input_columns_and_their_order(spark):
    schema = "other_1 string, body string, text int, id long"
    records = [("a", None, 7, 1), (None, NOTICE, None, 2)]
    deduped_df = drop_repeated_lines(
        make_df(spark, schema, records), id_col="id", text_col="body"
    )
    assert deduped_df.columns == ["other_1", "body", "text", "id", *RESULT_COLUMNS[1:]]
    assert_rows_equal(
        deduped_df, [(*records[0], "", 1, 0), (*records[1], NOTICE, 1, 0)]
    )


def test_shuffle_join_prunes_unused_columns(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = get_final_plan(drop_repeated_lines(docs).select(*RESULT_COLUMNS))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_repeated_lines(make_documents_df(spark, [])), [])
