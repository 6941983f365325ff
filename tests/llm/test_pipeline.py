import random
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from slatewright.sources.warehouse import Warehouse
from tests.llm.corpus import (
    apply_random_edits,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import create_arrow_table, create_df, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(13)
CLEAN_TEXTS = {i: generate_random_text(RNG, 150) for i in range(30)}
PASSAGE = generate_random_text(RNG, 55)
ITEM = generate_random_text(RNG, 20)
DEFECTIVE_TEXTS = {
    100: None,
    101: generate_random_text(RNG, 150, "αβγδεζηθ"),
    102: CLEAN_TEXTS[1],
    103: apply_random_edits(RNG, CLEAN_TEXTS[2], 2),
    104: f"{generate_random_text(RNG, 80)}.\n{PASSAGE}",
    105: f"{PASSAGE}!\n{generate_random_text(RNG, 80)}",
    106: f"{generate_random_text(RNG, 80)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | DEFECTIVE_TEXTS
    rows = [
        (i, t, None if i == 101 else "xx", "web", len(t or ""))
        for i, t in texts.items()
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), path / "documents.parquet"
    )
    items = create_arrow_table("item_id bigint, text string", [(1, ITEM)])
    pq.write_table(items, path / "benchmark.parquet")
    return str(path)


def test_stages_remove_expected_defects_and_rerun_resumes(
    spark, folder, root, monkeypatch
):
    sequences = rows_of(corpus_pipeline.run(spark, folder, root))
    texts = CLEAN_TEXTS | DEFECTIVE_TEXTS
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(
            Warehouse(spark, root).versions(f"corpus/{name}").require()
        )
        assert stage_df.schema == create_df(spark, DOCUMENTS_SCHEMA, []).schema
        rows = stage_df.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        dropped_ids.append(sorted(texts.keys() - {row.doc_id for row in rows}))
        texts = {row.doc_id: row.text for row in rows}
    assert dropped_ids == [[100, 101], [102, 103], [], [106]]
    assert texts == CLEAN_TEXTS | {
        i: DEFECTIVE_TEXTS[i].replace(PASSAGE, "") for i in (104, 105)
    }
    assert sorted(
        doc_id for _, _, doc_ids, _ in sequences for doc_id in doc_ids
    ) == sorted(texts)
    for _, token_ids, _, lengths in sequences:
        assert token_ids[4 * sum(lengths) :] == bytes(4 * (2048 - sum(lengths)))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert rows_of(corpus_pipeline.run(spark, folder, root)) == sequences


def test_changed_input_reruns_dependent_stages(
    spark, folder, root, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(folder, tmp_path / "data")
    executed_stages = []
    names = [name for name, _ in corpus_pipeline.STAGES]

    def make_spy_stage(name):
        return lambda spark, docs, sf_dir: executed_stages.append(name) or docs

    def rerun_with(table, schema, rows):
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{table}.parquet")
        executed_stages.clear()
        return corpus_pipeline.run(spark, str(data_dir), root).count(), executed_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_spy_stage(name)) for name in names]
    )
    n_docs = corpus_pipeline.run(spark, str(data_dir), root).count()
    assert rerun_with("benchmark", "item_id bigint, text string", []) == (
        n_docs,
        names[3:],
    )
    assert rerun_with("documents", DOCUMENTS_SCHEMA, [(1, "new")]) == (1, names)


@pytest.mark.parametrize(("n_rows", "expected"), [(0, [0] * 5), (6, [4, 4, 4, 6, 1])])
def test_stages_handle_edge_cases_and_empty_input(spark, folder, n_rows, expected):
    rows = [
        (None, None),
        (1, "", "xx"),
        *[(2, "abc", "xx")] * 2,
        (3, "ABC"),
        (None, "ab"),
    ]
    docs = add_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows[:n_rows]))
    with ThreadPoolExecutor(3) as executor:
        stages = (stage for _, stage in corpus_pipeline.STAGES)
        results = list(
            executor.map(lambda stage: stage(spark, docs, folder).toArrow(), stages)
        )
    assert list(map(len, results)) == expected
    assert sum(map(len, results[-1]["doc_ids"])) == n_rows
    assert all(result.column_names == docs.columns for result in results[:-1])
