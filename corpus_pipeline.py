"""Turn raw documents into token sequences for training.

Five steps, each on all that the one before has kept: toxic documents go; of each
group of near duplicates one stays; passages that occur elsewhere are cut out;
documents with benchmark passages go; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import bpe, decontamination, near_duplicates, passages, toxicity
from panelforge.llm.stages import store, use_small_batches
from panelforge.llm.token_counts import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` doesn't find toxic."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(toxicity.with_labels(docs, labels))
    toxicity.calibrate(model, toxicity.find_logits(docs, model), labels)
    return toxicity.remove_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word runs, and all others."""
    use_small_batches(spark)
    return near_duplicates.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur more than once."""
    use_small_batches(spark)
    done = passages.remove_repeats(docs)
    cut = F.col("result.n_removed") > 0
    document = (F.col("document").withField("text", F.when(cut, F.col("result.kept")).otherwise(F.col("document.text")))
                .withField("n_chars", F.when(cut, F.char_length("result.kept")).otherwise(F.col("document.n_chars")).cast("bigint")))
    return done.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    use_small_batches(spark)
    return decontamination.remove_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, in place of its text."""
    use_small_batches(spark)
    return bpe.encode_documents(docs, read_tokenizer(bpe.TOKENIZER)).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
