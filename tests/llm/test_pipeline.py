"""The pipeline's stages on a small made-up corpus whose columns are named like those that operators add."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_texts import file

CLASHING = ["kept", "score", "n_words", "n_removed", "_gone", "_key", "key", "fp", "component_id", "item_id"]


def sentence(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 0 to 29 are fine; the others each have one fault."""
    pick, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    item = sentence(pick, 25)
    texts = [sentence(pick, 60) + "\n" + sentence(pick, 60) for _ in range(30)]
    texts += [None, "", "too short", "again and again and so " * 30,
              texts[3].split("\n")[0] + "\n" + sentence(pick, 80),
              sentence(pick, 50) + " " + item + " " + sentence(pick, 50)]
    # Cut into other lines, so that it is no repeated line but a near copy.
    words = texts[5].split()
    texts.append("\n".join(" ".join(words[i:i + 40]) for i in range(0, len(words), 40)))
    rows = [(i, t, len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, texts, folder


def rows_of(df):
    return {r.doc_id: r for r in df.collect()}


def test_each_stage_takes_out_its_own_fault_only(spark, corpus):
    docs, texts, folder = corpus
    lost = {corpus_pipeline.good_documents: {30, 31, 32, 33}, corpus_pipeline.without_repeated_lines: set(),
            corpus_pipeline.without_near_duplicates: {31, 36}, corpus_pipeline.without_test_items: {35}}
    for stage, gone in lost.items():
        done = stage(spark, docs, folder)
        got = rows_of(done)
        assert done.columns == docs.columns and done.count() == len(got)
        assert set(range(len(texts))) - got.keys() == gone, stage
        for i, row in got.items():
            assert [row[c] for c in CLASHING] == [f"{c} {i}" for c in CLASHING]
            if stage is not corpus_pipeline.without_repeated_lines:
                assert row.text == texts[i]
            elif i != 34:
                assert (row.text, row.n_chars) == (texts[i], None if texts[i] is None else len(texts[i]))
            else:
                assert row.text == texts[34].split("\n")[1] and row.n_chars == len(row.text)


def test_token_ids_are_those_of_the_library(spark, corpus):
    docs, texts, folder = corpus
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    got = rows_of(corpus_pipeline.token_ids(spark, docs, folder))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_stages_take_empty_tables(spark, corpus):
    docs, _, folder = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
