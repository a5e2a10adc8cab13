"""Every stage treats documents by their text, whatever their ids."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, keep_good, keep_one_of_each_group, redact_secrets, run

WORDS = [f"w{i}" for i in range(60)]
CLEAN = "nothing to see in this text"


def documents(spark, rows):
    return spark.createDataFrame([(k, x, len(x or "")) for k, x in rows], "doc_id long, text string, n_chars long")


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_copies_go_without_ids_and_with_reused_ones(spark, scratch):
    base, near, other = " ".join(WORDS), " ".join([*WORDS[:-1], "new"]), " ".join(reversed(WORDS))
    second = " ".join(f"v{i}" for i in range(40))
    rows = [(None, base), (None, near), (7, near), (3, base), (3, other), (None, second), (None, second), (None, CLEAN), (7, CLEAN + " at all"),
            (None, None), (None, "")]
    got = left(keep_one_of_each_group(spark, documents(spark, rows), scratch))
    assert got == sorted([(3, base), (3, other), (None, second), (None, CLEAN), (7, CLEAN + " at all"), (None, None), (None, "")], key=repr)


def test_contaminated_texts_go_without_ids_and_with_reused_ones(spark, scratch):
    spark.createDataFrame([(1, " ".join(WORDS[:12]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leak = "so " + " ".join(WORDS[:11])
    rows = [(None, leak), (None, CLEAN), (5, leak + " x"), (5, CLEAN), (6, None)]
    assert left(drop_contaminated(spark, documents(spark, rows), scratch)) == sorted([(None, CLEAN), (5, CLEAN), (6, None)], key=repr)


def test_secrets_go_without_ids_and_with_reused_ones(spark, scratch):
    # Credentials made up for the test.
    first, second = "token=abcdefghij12 end", "a longer start, then 0123456789abcdef01"
    rows = [(None, first), (None, CLEAN), (5, first), (5, second), (5, CLEAN), (6, None)]
    got = redact_secrets(spark, documents(spark, rows), scratch)
    clean = ["[SECRET] end", "a longer start, then [SECRET]"]
    assert left(got) == sorted([(None, clean[0]), (None, CLEAN), (5, clean[0]), (5, clean[1]), (5, CLEAN), (6, None)], key=repr)
    assert all(r.n_chars == len(r.text) for r in got.where("text IS NOT NULL").collect())


def test_poor_texts_go_and_other_columns_do_no_harm(spark, scratch):
    good = lambda i: " ".join(WORDS[i % 7::2]) + f" and text {i}"
    rows = [(i, good(i) if i % 2 else "### $$$ %%% " * (5 + i % 9)) for i in range(200)]
    docs = documents(spark, rows).withColumn("score", F.lit("mine")).drop("n_chars")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    got = keep_good(spark, docs, scratch)
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == set(range(1, 200, 2))
    assert redact_secrets(spark, docs, scratch).count() == 200


def test_all_stages_on_documents_and_on_none(spark, scratch):
    text = lambda i: " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30 + i))
    for name, rows in (("some", [(i, text(i)) for i in range(20)] + [(50, text(3))]), ("none", [])):
        folder = f"{scratch}/{name}"
        documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, text(5))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert {r.doc_id for r in run(spark, folder).collect()} == ({*range(20)} - {5} if rows else set())
