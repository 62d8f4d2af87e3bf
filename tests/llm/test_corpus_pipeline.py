import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowline.llm.jobs import PACKING_TOKENIZER
from flowline.llm.tables import SCHEMAS
from flowline.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    generate_labelled_texts,
    junk,
    generate_edge_case_rows,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

QUESTION = prose(30, "question")
FOOTER = prose(8, "footer")
ESSAY = prose(300, "essay")
INJECTED_DOCS = [
    (500, junk(100, 500)),
    (501, f"{prose(80, 501)}\n{FOOTER}"),
    (502, f"{prose(80, 502)}\n{FOOTER}!"),
    (503, f"{prose(80, 501)}\n{FOOTER}"),
    (504, ESSAY),
    (505, ESSAY.replace("\n", " ") + " Rewrapped."),
    (506, f"{prose(100, 506)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by name."""
    labelled_texts = generate_labelled_texts(160)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_rows = [
        *(row[:2] for row in labelled_texts),
        *INJECTED_DOCS,
        *generate_edge_case_rows(),
    ]
    labels = [(doc_id, quality, None) for doc_id, _, quality in labelled_texts]
    data_dir = write_corpus(
        corpus_dir, labels=labels, benchmark=[(1, QUESTION), (None, None)]
    )
    docs_df = create_df(
        spark, SCHEMAS["documents"], [(*row, None, "web", None) for row in doc_rows]
    )
    add_conflicting_columns(docs_df).write.mode("overwrite").parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    paths = {"input": "documents.parquet"} | {
        name: f"out/{name}" for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: spark.read.parquet(f"{data_dir}/{path}") for name, path in paths.items()
    }


def test_each_stage_removes_expected_documents(stages):
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stages.values()
    ]
    low_quality_ids = {*range(0, 160, 4), 500, 9001, 9002, 9003, -(2**63)}
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        low_quality_ids,
        {503},
        {505},
        {506},
        set(),
    ]
    assert (
        stages["decontamination"]
        .where("doc_id IN (9004, 9005) OR doc_id IS NULL")
        .count()
        == 4
    )


def test_stages_before_packing_preserve_schema(stages):
    *document_dfs, _ = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in document_dfs)


def test_packed_sequences_encode_cleaned_text(stages):
    expected_text = prose(80, 502)
    row = stages["decontamination"].where("doc_id = 502").first()
    assert (row.text, row.n_chars) == (expected_text, len(expected_text))
    chunks = stages["packing"].where("doc_id = 502").orderBy("start").collect()
    encoding = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).encode(
        expected_text
    )
    assert np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist() == [
        *encoding.ids,
        2,
    ]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
