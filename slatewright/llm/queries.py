"""Jobs that run each corpus operator on a data directory with production settings.

The jobs summarize operator output as counts and digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.llm import (
    chat,
    chat_audit,
    decontamination,
    divergence,
    fill_in_middle,
    jaccard,
    language,
    main_text,
    packing,
    repeats,
    secret_scan,
    sharding,
    url_rules,
    vector_search,
)
from slatewright.operators.groups import repartition_small_scan
from slatewright.session import checkpoint, scratch_path

# Filter rules for crawled URLs, as (verdict, host, path).
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 24,
    map_folder: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a `slot` (position) in it, balancing shards by byte size.

    The slot map is persisted in `map_folder` so that later runs can update it incrementally.
    """
    records = checkpoint(
        sharding.measure_documents(read_table(spark, data_dir, "documents"))
    )
    slot_map = sharding.plan_shards(
        records, n_shards, map_folder or scratch_path(spark, "slots")
    )
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format completed conversations and audit the rendered output."""
    return chat_audit.audit_rendered_chats(
        chat.format_chats(chat.messages_to_events(messages))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    hits = decontamination.find_hits(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def embedding_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` neighbors by inner product, with embeddings quantized to steps of 1/256.

    The queries are the vectors whose id is a multiple of `query_every`.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.filter(
        vector_search.is_valid_vector(F.col("embedding"))
    ).selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    )
    return vector_search.top_k(
        vectors, vectors.filter(f"vec_id % {query_every} = 0"), k
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity on five-word shingles."""
    groups = jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 400 bytes.

    Many repeated passages of fifty or sixty words are shorter than that, so `text` is deduplicated
    with a 250-byte threshold, and `n_passage_bytes` counts the bytes removed at that threshold.
    """
    return repeats.cut_at_two_lengths(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_bytes - nvl(octet_length(text), 0) AS n_passage_bytes",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules to each page's URL. URLs that match no rule are allowed."""
    rules = url_rules.create_rule_table(spark, CRAWL_RULES)
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    predictions = language.identify_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return piece_manifest(packing.pack(read_table(spark, data_dir, "documents")))


def piece_manifest(packed: packing.Packing, *extra_cols: str) -> DataFrame:
    """Return each piece with its token id checksum, sequence position and any `extra_cols`."""
    pieces = packed.pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pieces.join(packed.places, "piece_id").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle transform, with digests to verify the round trip."""
    examples = fill_in_middle.fill_in_middle(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    texts = {
        "output_sha256": F.col("output"),
        "restored_sha256": fill_in_middle.restore_text(),
    }
    digests = {name: F.sha2(text, 256) for name, text in texts.items()}
    return examples.withColumns(digests).drop("output")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergences and each source's 50 most typical terms, per language."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
