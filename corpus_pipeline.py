"""From raw documents to training shards, in five stages.

Each stage works on what the one before kept and is written out before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm import quality
from flowtide.llm.decontaminate import find_phrases, is_contaminated
from flowtide.llm.jaccard import jaccard_components
from flowtide.llm.mixing import mix_sources, word_count
from flowtide.llm.scratch import settled
from flowtide.llm.sharding import shard_documents
from flowtide.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good.

    The classifier learns from the labelled documents that are still there.
    """
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out()).select("doc_id", F.col("quality").alias("good"))
    scored = quality.score_documents(docs.select(F.struct("*").alias("doc"), "text"), quality.train(docs, labels))
    return scored.where("score >= 0.5").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share four fifths of their five-word shingles. Rows that repeat an id stay or go together.
    """
    groups = jaccard_components(docs, words=5, percent=80)
    return docs.join(groups.where("id = component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark phrases."""
    found = find_phrases(docs.select(F.struct("*").alias("doc"), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated(F.col("found"))).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, up to three times."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(sized, "size").where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Spread the documents over 16 shards of equal size; adds ``shard`` and ``slot``."""
    return shard_documents(docs, shards=16)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = settled(docs, name.replace(" ", "-"))
    return docs
