import random
from pathlib import Path

from pyspark.sql.functions import avg, col

from schemaledger.llm.documents import read_table
from schemaledger.llm.quality import ResamplingConfig, resample
from tests.llm.texts import to_multiset, random_prose, words

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SMALL_CONFIG = ResamplingConfig(hash_bits=12)


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = resample(docs_df, labels_df.where("doc_id % 3 > 0")).select(
        "doc_id", "keep"
    )
    held_out_df = predictions_df.join(
        labels_df.where("doc_id % 3 = 0 AND toxic = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_rejects_documents_with_sparse_toxic_words(spark, make_docs):
    rng = random.Random(1)
    # The toxic word is synthetic.
    rows = [
        (n, random_prose(rng, 150) + " grobnik" * (n % 7 == 0)) for n in range(1400)
    ]
    labels = [(n, 1, int(n % 7 == 0)) for n in range(700)]
    predictions_df = resample(
        make_docs(rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert {row.doc_id for row in predictions_df.collect() if not row.keep} == set(
        range(0, 1400, 7)
    )


def test_flags_unseen_toxic_word_variants_but_not_long_clean_text(spark, make_docs):
    rng = random.Random(3)

    def generate_toxic_words() -> str:
        # The stem is synthetic, and almost every generated variant is unique.
        return "".join(f" Grobn{''.join(words(rng, 3))}" for _ in range(2))

    rows = [
        (n, random_prose(rng, 150) + (generate_toxic_words() if n % 7 == 0 else ""))
        for n in range(1400)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n % 7 == 0)) for n in range(700)], LABEL_SCHEMA
    )
    predictions_df = resample(
        make_docs([*rows, (1401, random_prose(rng, 300_000))]), labels_df
    )
    assert {row.doc_id for row in predictions_df.collect() if row.toxic} == set(
        range(0, 1400, 7)
    )


def test_toxicity_on_held_out_labels_per_language(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = resample(docs_df, labels_df.where("doc_id % 3 > 0")).select(
        "doc_id", "keep"
    )
    held_out_df = predictions_df.join(
        labels_df.where("doc_id % 3 = 0 AND quality = 1"), "doc_id"
    )
    groups = held_out_df.join(docs_df, "doc_id").groupBy("lang", "toxic")
    for lang, toxic, keep_rate in groups.agg(avg(col("keep").cast("int"))).collect():
        assert keep_rate <= 0.25 if toxic else keep_rate >= 0.97, (
            lang,
            toxic,
            keep_rate,
        )


def test_gumbel_top_k_sampling_is_deterministic(spark, make_docs):
    rng = random.Random(2)
    docs_df = make_docs(
        (n, random_prose(rng, 40) if n % 2 else "buy | now | " * 20)
        for n in range(2000)
    )
    labels_df = spark.createDataFrame(
        [(n, 1, 0) for n in range(1, 600, 2)], LABEL_SCHEMA
    )
    ranked_pdf = (
        resample(docs_df, labels_df, SMALL_CONFIG._replace(k=300))
        .orderBy("rank")
        .toPandas()
    )
    assert ranked_pdf.sampled.tolist() == [True] * 300 + [False] * 1700
    assert (
        ranked_pdf.gumbel_key.is_monotonic_decreasing
        and (ranked_pdf.doc_id[:300] % 2 == 1).all()
    )
    noise = ranked_pdf.gumbel_key - ranked_pdf.log_weight
    assert abs(noise.mean() - 0.577) < 0.1 and abs(noise.std() - 1.283) < 0.1
    repartitioned_pdf = (
        resample(docs_df.repartition(5), labels_df, SMALL_CONFIG._replace(k=300))
        .orderBy("rank")
        .toPandas()
    )
    assert repartitioned_pdf.equals(ranked_pdf)


def test_handles_edge_case_rows_and_uninformative_labels(spark, make_docs):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, "é" * 500_000),
    ]
    labels = [(None, 1, 0), (3, None, None), (4, 1, 0), (4, 0, 0), (99, 1, 0)]
    predictions_df = resample(
        make_docs(rows), spark.createDataFrame(labels, LABEL_SCHEMA), SMALL_CONFIG
    )
    assert to_multiset(
        predictions_df.select("doc_id", "log_weight", "keep").collect()
    ) == to_multiset(
        [
            (1, None, False),
            (2, None, False),
            (None, 0, True),
            *[(3, 0, True)] * 2,
            (4, 0, True),
        ]
    )
