"""Test the pipeline end to end on a corpus with one injected case per stage. The email address is synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, make_docs_df, prose
from txlens.llm.__main__ import main
from txlens.llm.tables import WORD_TOKENIZER, tokenizer_path

COLUMNS = "lang string, source string, n_chars long, kept string, row string, `doc.key` string"
ITEM = prose(999, 30)


def write_corpus(spark, data_dir, rows, labels):
    docs = make_docs_df(
        spark, [(*row, "en", None, None, "a", "b", "c") for row in rows], COLUMNS
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_docs_df(spark, labels, "quality int").drop("text").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_docs_df(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs.columns


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, prose(n, 80)) for n in range(70)] + [
        (70, prose(70, 20_000)),
        (None, prose(71, 80)),
    ]
    dirty = [
        (100, prose(100, 80).replace(" ", "### ")),
        (101, f"{clean[70][1]} more"),
        clean[3],
        (102, clean[4][1]),
    ]
    dirty += [
        (103, f"{prose(103, 80)} {ITEM}"),
        (104, f"{prose(104, 80)} a@b.org"),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    columns = write_corpus(
        spark, tmp_path, clean + dirty, [(n, None, 1) for n in range(70)]
    )

    df = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in [*clean, (104, f"{prose(104, 80)} [EMAIL]")]:
        ids = tokenizer.encode(text).ids
        expected.append(
            (
                doc_id,
                text,
                "en",
                None,
                len(text),
                "a",
                "b",
                "c",
                ids,
                len(ids),
                tokenizer.decode(ids),
            )
        )
    assert df.columns == [*columns, "token_ids", "n_tokens", "decoded"] and sort_rows(
        df
    ) == sort_rows(expected)


def test_empty_corpus_produces_empty_output(spark, configure, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    corpus_pipeline.main([f"--data={tmp_path}", f"--save={tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("doc_id", "token_ids").collect()
        == []
    )


def test_cli_runs_single_query(spark, configure, tmp_path):
    write_corpus(spark, tmp_path, [(1, "a@b.org")], [])
    main(["personal_data", f"--data={tmp_path}", f"--save={tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").first().spans == "email:0:7"
