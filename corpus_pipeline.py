"""From raw documents to training samples: the corpus pipeline.

Each stage takes (session, documents, input folder) and works on everything the
stage before it kept. ``run`` writes the result of each stage as Parquet under
the cluster's shared folder and reads it again for the next one, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import jobs, mixing, repeats, segmentations, simhash, toxicity
from starforge.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.learn(docs, jobs.learning_labels(spark, folder))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier document holds."""
    return repeats.without_repeats(docs, length=50)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix of one and a half times the words, with sources weighted 3:1:2; ``pass`` numbers the copies of a document."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_passes=2, pass_col="pass")


def encode_samples(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document as piece ids; copies of a document get samples of their own."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentations.sample_segmentations(docs, model, seed_cols=[c for c in docs.columns if c == "pass"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("segmentations", encode_samples),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
