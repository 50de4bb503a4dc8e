"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and mix raw documents.

Each stage takes the previous stage's output and the directory containing the other input tables.
Handling of null or empty text, duplicate rows and extra columns depends on the stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.llm import decontamination, mixing, quality, secret_scan, simhash
from reelstrata.llm.corpus import read_table
from reelstrata.sources.scratch import ScratchTable


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and labels, then drop low-quality ones."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all documents."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each as often as the default curriculum samples it."""
    return mixing.plan_default_mix(docs).arrange(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    intermediate = ScratchTable(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in middle_stages:
        intermediate = intermediate.replaced_by(stage(spark, intermediate.rows, sf_dir))
    return last_stage(spark, intermediate.rows, sf_dir)
