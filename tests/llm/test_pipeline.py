"""Pipeline tests on a synthetic corpus with cases injected per stage; ``grr`` marks toxic text."""

from pathlib import Path

import pytest

import corpus_pipeline
from tablewood.llm.corpus import resolve_tokenizer_path
from tablewood.llm.queries import RANK_FILE
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    random_text,
    table,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text("passage", 60)
LEAK = random_text("leak", 15)
CLEAN = {n: random_text(n, 150) for n in range(100, 130)}
TOXIC = {
    n: f"{random_text(n, 70)} grr {random_text(-n, 70)} grr" for n in range(200, 212)
}
INJECTED_DOCS = {
    300: CLEAN[100],
    301: replace_random_words(CLEAN[101], 1, 1),
    302: f"{random_text(302, 150)}:{PASSAGE}",
    303: f"{random_text(303, 150)};{PASSAGE}",
    304: PASSAGE,
    305: f"{random_text(305, 150)} {LEAK}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_ROWS, *(CLEAN | TOXIC | INJECTED_DOCS).items()]
    docs = [(n, text, None, "web", len(text) if text else None) for n, text in texts]
    tables = {
        "documents": (docs, COLUMNS),
        "labels": (
            [(n, int(n in TOXIC)) for n in [*CLEAN, *TOXIC][:-2]],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, LEAK)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stages_remove_injected_cases_and_are_skipped_on_rerun(spark, folder, output):
    encoded = collect_by_id(corpus_pipeline.run(spark, folder, output))

    expected = EDGE_CASE_TEXTS | CLEAN | TOXIC | INJECTED_DOCS
    for stage, dropped, changed in [
        ("toxicity", TOXIC, {}),
        ("near_duplicates", [300, 301, 2**62], {}),
        ("repeated_passages", [304], {303: f"{random_text(303, 150)};"}),
        ("decontamination", [305], {}),
    ]:
        expected = {
            n: text for n, text in expected.items() if n not in dropped
        } | changed
        stage_df = spark.read.parquet(f"{output}/{stage}/attempt-*")
        assert stage_df.dtypes == table(spark, [], COLUMNS).dtypes[:5]
        assert {
            n: tuple(row.values())[1:] for n, row in collect_by_id(stage_df).items()
        } == {
            n: (text, None, "web", len(text) if text else None)
            for n, text in expected.items()
        }
    reference = brute_force.load_tiktoken_encoding(resolve_tokenizer_path(RANK_FILE))
    assert {n: row["ids"] for n, row in encoded.items()} == {
        n: reference.encode_ordinary(text or "") for n, text in expected.items()
    }
    assert collect_by_id(corpus_pipeline.run(spark, folder, output)) == encoded
    assert len(list(Path(output).glob("*/attempt-*"))) == len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, table(spark, [], COLUMNS), folder).collect() == []
