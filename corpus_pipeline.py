"""From raw documents to token files for training.

Toxic documents go, one document stays of each group of near-copies, documents with benchmark
passages go, sources are mixed, and the mix is written as token ids. Each stage takes the rows that
the stage before has kept, and is written before the next begins, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid.llm.decontamination import drop_contaminated
from spotgrid.llm.mixing import mix_sources, with_domain
from spotgrid.llm.ngram_join import one_of_each_group
from spotgrid.llm.token_files import token_file_digest
from spotgrid.llm.toxicity import drop_toxic
from spotgrid.sources.scratch import stored

#: Sources are evened out a little, and small ones repeat some documents. The mix has ``BUDGET`` times
#: the words, or more if it takes more to have every document of every source at least once.
BUDGET, SMOOTHING, LEAST_EPOCHS = 1.25, 0.9, 1.0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mix_sources(with_domain(docs), budget=BUDGET, smoothing=SMOOTHING, least_epochs=LEAST_EPOCHS)
    return mixed.select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_file_digest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; one row for each document of the mix, as its files have it."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), name.replace(" ", "-"))
    return rows
