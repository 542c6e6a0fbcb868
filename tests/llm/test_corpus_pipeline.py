from collections import defaultdict

import corpus_pipeline
from searchlake.llm.queries import BYTE_TOKENIZER
from searchlake.llm.tables import SCHEMAS
from searchlake.workspace import materialize, create_local_df
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
)

LETTERS = "aeiklmn"


def test_each_stage_filters_expected_documents(spark):
    clean_texts = {
        i: generate_text(i, 5000 if i == 1 else 300, LETTERS) for i in range(30)
    }
    unidentified = [
        (100, None, None),
        (101, "", "aa"),
        (102, "1 2 3 " * 40, "aa"),
        (103, generate_text(0, 300, "漢字仮名"), None),
    ]
    low_quality = [
        (200, generate_text(200, 20, LETTERS), "aa"),
        (201, f"{generate_text(201, 150, LETTERS)} " * 2, "aa"),
    ]
    duplicates = [(0, clean_texts[0], "aa"), (300, clean_texts[0].upper(), None)]
    duplicates += [(301, f"{clean_texts[1]} lemma", "aa"), (None, clean_texts[2], "aa")]
    clean_rows = [(doc_id, text, "aa") for doc_id, text in clean_texts.items()]
    docs_df = documents(spark, clean_rows + unidentified + low_quality + duplicates)
    input_columns = docs_df.columns
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        [clean_rows + low_quality + duplicates, clean_rows + duplicates, clean_rows],
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            str(row[0]) for row in expected_rows
        )

    token_ids_by_doc = defaultdict(bytes)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").orderBy("piece").collect()
    ):
        token_ids_by_doc[chunk.doc_id] += chunk.ids
    assert token_ids_by_doc == {
        doc_id: pack_token_ids([*reference_token_ids(tokenizer, text), 2])
        for doc_id, text in clean_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
