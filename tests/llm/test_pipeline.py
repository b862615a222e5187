"""Pipeline tests on a synthetic corpus that contains documents for each filter stage to drop."""

import pytest

import corpus_pipeline
from munipanel.llm import language
from munipanel.llm.queries import is_held_out
from munipanel.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.test_packing import ids_of, reference_tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, with_ids, prose

CORPUS_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_ITEM = prose(99, 30)

CLEAN_DOCS = [
    (n, prose(n, 80 * n, lang), lang) for n, lang in with_ids(["aa", "bb"] * 6, 1)
]
CLEAN_DOCS += [(20, prose(20, 6000), None), (21, prose(21), "bb")]
DROPPED_BY_STAGE = {
    "quality_rules": [(n, text, "aa") for n, text in with_ids(EDGE_CASE_TEXTS, 30)],
    "language_id": [(50, prose(50, lang=list(SYLLABLES)[-1]), None)],
    "simhash_near_dedup": [
        CLEAN_DOCS[0],
        (60, *CLEAN_DOCS[1][1:]),
        (61, prose(20, 6000) + "Ka.", "aa"),
    ],
    "benchmark_decontamination": [
        (70, prose(70) + BENCHMARK_ITEM.replace("a", "e", 3), "aa")
    ],
}
CORPUS = CLEAN_DOCS + [row for rows in DROPPED_BY_STAGE.values() for row in rows]


@pytest.fixture
def data_dir(frame, tmp_path):
    benchmark = frame([(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_the_rest(
    spark, documents, data_dir
):
    docs = documents(CORPUS, CORPUS_SCHEMA)
    remaining_rows = list(CORPUS)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = materialize(apply(spark, docs, data_dir))
        for row in DROPPED_BY_STAGE[name]:
            remaining_rows.remove(row)
        expected = documents(remaining_rows, CORPUS_SCHEMA)
        assert docs.dtypes == expected.dtypes
        assert_rows_equal(docs, expected)


def test_language_stage_drops_unseen_language_in_known_script(spark, documents):
    labelled_rows = [
        (n, prose(n, 50 + n, lang), lang) for n, lang in with_ids(["aa", "bb"] * 150)
    ]
    # Synthetic Portuguese text.
    portuguese_text = """
        Todo sábado o povo do vale vinha para a reta do lago, pelo lado da mata, para pagar o gado
        e tomar a sopa do palácio. A visita do piloto, parado sobre a torre, era a nota do dia: ele
        relata a vida na capital, repara a porta, mira a pista e volta para a vila num minuto.
    """
    docs = documents([*labelled_rows, (900, portuguese_text, None)], CORPUS_SCHEMA)
    predictions_df = language.predict_language(docs, language.learn_prototypes(docs))
    assert predictions_df.filter("doc_id = 900").first().score > language.MIN_SCORE
    assert_rows_equal(
        corpus_pipeline.identify_languages(spark, docs, ""),
        documents(labelled_rows, CORPUS_SCHEMA),
    )


def test_language_stage_trains_on_all_labelled_rows(spark, documents):
    rare_language_df = documents(
        [(n, prose(n, lang="cc"), "cc") for n in range(100, 120)], CORPUS_SCHEMA
    )
    docs = documents(CLEAN_DOCS, CORPUS_SCHEMA).union(
        rare_language_df.filter(is_held_out())
    )
    assert docs.count() > len(CLEAN_DOCS)
    assert_rows_equal(corpus_pipeline.identify_languages(spark, docs, ""), docs)


def test_pipeline_packs_exactly_the_clean_documents(spark, documents, data_dir):
    documents(CORPUS, CORPUS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    ids_by_doc, tokenize = {}, reference_tokenizer()
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(ids_of(chunk.ids))
    assert ids_by_doc == {
        doc_id: [*tokenize(text), 2] for doc_id, text, _ in CLEAN_DOCS
    }


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_null_rows_and_empty_input(
    spark, documents, data_dir, name, apply
):
    assert apply(spark, documents([], CORPUS_SCHEMA), data_dir).count() == 0
    nulls_df = documents([(None, None, None)] * 2, CORPUS_SCHEMA)
    assert apply(spark, nulls_df, data_dir).count() == (
        0 if name == "quality_rules" else 2
    )
