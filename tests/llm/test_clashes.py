"""Every operator on documents that its inner names clash with: repeated rows, one very long text, nulls, no rows."""

import uuid

import pytest

import corpus_pipeline
from clickflow.llm import exact_duplicates, near_duplicates, pair_encoding, quality_model, repeated_passages, source_mix, spelling_variants
from clickflow.llm.length_packing import default_tokenizer
from clickflow.runtime import run_dir

CLASHING = ["id", "_id", "_key", "key", "term", "set", "size", "n", "word", "ids", "row", "copies", "kept_id", "kept_key"]
STAGES = {
    "quality": lambda docs, scratch: quality_model.keep_good(docs, docs.filter("doc_id < 20"), scratch),
    "exact": exact_duplicates.drop_equal_texts,
    "near": near_duplicates.keep_one_of_each,
    "mix": source_mix.draw_mix,
}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(f"w{(i * k) % 97}" for k in range(1, 40)) for i in range(40)] + ["long text " * 60_000, None, ""]
    rows = [(i, t, "en", "s", *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_clashing_columns(spark, docs, name):
    out = STAGES[name](docs, run_dir(spark, uuid.uuid4().hex))
    assert out.columns == docs.columns
    rows = out.collect()
    assert len({r.doc_id for r in rows}) > 30 and all(r[c] == "x" for r in rows for c in CLASHING)
    assert STAGES[name](docs.limit(0), run_dir(spark, uuid.uuid4().hex)).count() == 0


def test_other_operators_take_clashing_columns(spark, docs, tmp_path):
    assert repeated_passages.remove_repeats(docs, run_dir(spark, uuid.uuid4().hex)).count() == 46
    assert corpus_pipeline.packed_documents(spark, docs, str(tmp_path)).select("doc_id").distinct().count() == 43
    encoded = pair_encoding.encode_texts(docs, default_tokenizer())
    assert encoded.count() == pair_encoding.decode_ids(encoded, default_tokenizer()).count() == 46
    assert spelling_variants.count_words(docs).count() == 0
