"""The whole pipeline over small made-up tables, odd texts included."""

import random
import tempfile

import pytest

import corpus_pipeline

ITEM = "Tom buys 4 crates of pears on Friday and sells half of them to the baker before noon on Sunday."


@pytest.fixture()
def folder(spark):
    """Writes the tables that the pipeline reads, from document texts by id."""
    def write(texts):
        root = tempfile.mkdtemp(prefix="listwise-corpus-")
        rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
        tables = {
            "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
            "labels": ([(i, int(not (texts[i] or "").startswith("!!")), 0) for i in list(texts)[::2]],
                       "doc_id long, quality int, toxic int"),
            "benchmark": ([(1, ITEM)], "item_id long, text string")}
        for name, (data, columns) in tables.items():
            spark.createDataFrame(data, columns).write.parquet(f"{root}/{name}.parquet")
        return root
    return write


def test_pipeline_packs_clean_documents_once(spark, folder):
    draw = random.Random(9)
    words = ["river", "stone", "light", "morning", "quiet", "garden", "paper", "window", "letter", "road"]
    texts = {i: " ".join(draw.choice(words) + draw.choice(["", "s", "ly", "ing"]) for _ in range(120)) for i in range(80)}
    texts |= {i: "!! buy now $$$ " * 30 for i in range(100, 140)}
    texts |= {200: texts[3], 201: f"{texts[4]} {ITEM}", 202: None, 203: "", 204: " ".join(texts[i] for i in range(40)) * 9}
    rows = corpus_pipeline.run(spark, folder(texts)).collect()
    packed = {r["doc_id"] for r in rows}
    assert packed >= set(range(80))
    # The copy lost its only line; of texts without words one is left, as its end mark.
    assert sum(r["length"] for r in rows if r["doc_id"] in (200, 202, 203)) == 1
    assert not packed & {*range(100, 140), 201}
    assert sum(r["length"] for r in rows if r["doc_id"] == 204) > 40_000


def test_pipeline_over_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder({})).count() == 0
