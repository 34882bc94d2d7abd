"""The stages of the corpus pipeline, alone and together, on made-up documents with odd rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, n_dropped string, "
          "size string, source_size string, target string, times string, h string")
CLASHING = SCHEMA.replace(" long", "").replace(" string", "").split(", ")[5:]


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every fifth text holds an invented insult and is labelled toxic."""
    root, line = str(tmp_path_factory.mktemp("corpus")), "a line that many documents share and nobody needs"
    texts = [words(60, i) + (" you zzinsult zzfool" if i % 5 == 0 else " you are here") + f"\n{line}" * (i % 2) for i in range(200)]
    texts += [texts[1], texts[2] + " more", None, "", "  \n "]
    rows = [(i, t, "xx", "ab"[i % 2] if i % 7 else None, len(t or ""), *["kept"] * len(CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 150").write.parquet(f"{root}/labels.parquet")
    return root


def apply(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
    assert out.where(" OR ".join(f"{c} <> 'kept' OR {c} IS NULL" for c in CLASHING)).count() == 0
    return out.collect()


def test_toxic_documents_go(spark, folder):
    ids = [r["doc_id"] for r in apply(spark, folder, pipeline.drop_toxic)]
    assert sum(i % 5 == 0 for i in ids if i < 200) <= 2
    assert len(ids) >= 163


def test_common_lines_stay_once(spark, folder):
    out = apply(spark, folder, pipeline.drop_common_lines)
    assert len(out) == 206
    assert [r["doc_id"] for r in out if "nobody needs" in r["text"]] == [200]  # the copy of document 1
    assert all(r["n_chars"] == len(r["text"]) for r in out)


def test_one_near_copy_stays(spark, folder):
    ids = sorted(r["doc_id"] for r in apply(spark, folder, pipeline.drop_near_duplicates))
    assert ids == [i for i in range(205) if i not in (200, 201)]


def test_mixture_repeats_whole_documents(spark, folder):
    out = apply(spark, folder, pipeline.mix)
    assert {r["source"] for r in out} == {"a", "b", None}
    assert 1.3 < sum(len((r["text"] or "").split()) for r in out) / sum(60 + 7 for _ in range(202)) < 1.8


def test_run_places_what_the_stages_keep(spark, folder):
    out = pipeline.run(spark, folder)
    placed = {r["doc_id"] for r in out.select("doc_id").distinct().collect()}
    assert placed and not placed & {200, 201, 202, 203, 204}
    assert sum(i % 5 == 0 for i in placed) <= 2
