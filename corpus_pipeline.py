"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. Each stage takes a Spark session,
the previous stage's output and the landing directory. All stages except the last preserve their
input columns. Documents with no id or too little text are dropped, duplicate rows are
deduplicated, and empty input produces an empty mix.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm.decontamination import drop_leaks
from minutebars.llm.jaccard_join import drop_near_duplicates
from minutebars.llm.jobs import SOURCE_WEIGHTS
from minutebars.llm.mixing import plan_mix, round_robin_weights
from minutebars.llm.quality_rules import drop_low_quality
from minutebars.llm.secret_scan import MASK, mask_secrets
from minutebars.session import build_session, get_job_dir
from minutebars.sources.files import Folder
from minutebars.sources.landed import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for texts that contain a mask."""
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into blocks and assign the blocks to shards by source weight."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).passages(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training mix.

    Each stage's output is written to ``out_dir/<stage>`` and read back by the next. Pass the
    ``out_dir`` of an interrupted run to resume it, skipping the completed stages.
    """
    job_dir = get_job_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not Folder(spark, job_dir).has(name):
            staging_name = f"_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{staging_name}")
            Folder(spark, job_dir).rename(staging_name, name)
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "out_dir", help="folder for the stages' results; give it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.out_dir)
