"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. The first stage drops null texts, but every stage
accepts them, along with duplicate rows, null ids, texts of any length, arbitrary extra columns and
empty input. The first stage trains on the labels in the `lang` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.llm import decontamination, jaccard, language, packing, repeats
from slatewright.llm.queries import read_table
from slatewright.sources.warehouse import FILE_FINGERPRINT_SQL, Warehouse

# Number of document chunks each task packs into sequences. Their token ids take at most 160 MB.
POOL_SIZE = 20_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or do not resemble any language labeled in `lang`."""
    return language.drop_rejected(docs, language.fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage, then drop documents whose text is null or blank.

    Recomputes `n_chars` if the column is present.
    """
    deduped_df = repeats.remove_repeats(docs, repeats.PASSAGE_BYTES).filter(
        F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence: `ids` padded to 2048, and per-chunk `doc_ids` and `lengths`."""
    return packing.pack(docs, pool_size=POOL_SIZE).sequences()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]
# Maps a stage to the input table that it is the first to depend on.
FIRST_INPUT_TABLES = {"language_id": "documents", "decontamination": "benchmark"}


def run(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is published as Parquet under `warehouse` and read back from there. It is
    reused only while its upstream input files are unchanged. An interrupted run therefore resumes
    after the last completed stage, a new benchmark reruns the last two stages, and new documents
    rerun all of them.
    """
    store = Warehouse(spark, warehouse)
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = ""
    for name, apply_stage in STAGES:
        if name in FIRST_INPUT_TABLES:
            fingerprint += _fingerprint_table_files(
                read_table(spark, sf_dir, FIRST_INPUT_TABLES[name])
            )
        versions = store.versions(f"corpus/{name}")
        if not versions.current(fingerprint):
            versions.publish(
                apply_stage(spark, docs, sf_dir).write.parquet, fingerprint
            )
        docs = spark.read.parquet(versions.require(fingerprint))
    return docs


def _fingerprint_table_files(df: DataFrame) -> str:
    """Return a 16-digit hex hash that changes when a source file is added, rewritten or removed."""
    files_df = df.selectExpr(f"{FILE_FINGERPRINT_SQL} AS file").distinct()
    return files_df.selectExpr(
        "printf('%016x', nvl(bit_xor(xxhash64(file)), 0))"
    ).first()[0]
