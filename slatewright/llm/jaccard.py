"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

The join partitions the shingle universe into segments; see `shingles`. It runs three steps over the
distinct texts, each handling what the previous step left unresolved:

1. Count the segments of all sets. A set with a zero-cost probe allocation has no matches.
2. Link the sets in high-frequency segments to a representative leader, avoiding pairwise comparison
   within groups. Sets that share only a template are flagged, as no two of them can be similar.
3. Index the remaining sets with their one-deletion neighborhoods, and allocate probes by the cost
   of sets in other groups. Each set is shuffled to the blocks its probes match and verified there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.arrays import split_batches
from slatewright.llm.census import REQUEST_SCHEMA, choose_num_partitions
from slatewright.llm.columns import (
    IDENTITY,
    hash_bucket,
    select_identity_and_text,
    join_findings,
)
from slatewright.llm.components import connected_components
from slatewright.llm.piles import collapse_large_groups
from slatewright.llm.segment_probes import (
    FOLLOWER_SCHEMA,
    LINK_SCHEMA,
    PROBE_SCHEMA,
    SCREENED_SCHEMA,
    LeaderSelectionStep,
    ProbingStep,
    ScreeningStep,
)
from slatewright.llm.shingles import Similarity
from slatewright.llm.staging import stage
from slatewright.operators.groups import join_lookup

# Estimated per-row overhead in a task, in addition to the text itself.
ROW_OVERHEAD_BYTES = 100
# The priority of all unlinked templated sets. They probe other sets, but not each other.
LOWEST_PRIORITY = -1


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = 4 << 20,
    crowd: int = 32,
) -> DataFrame:
    """Return the identity columns, `n_shingles` and `component_id` for each row of `docs`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words for a
    shingle counts as one shingle. The component id is the minimum `doc_id` in a connected component
    of similar texts. Every link is verified on the words; sizes and candidates use 64-bit hashes.

    Null and wordless texts have no shingles and are singletons. Rows are compared by text, so
    duplicate rows get the same result, and a non-null id is always preferred as the component id.
    Texts are never truncated, other columns are ignored regardless of name, and empty input gives
    empty output. `block_bytes` and `crowd` only tune performance and never affect the result.
    """
    texts = select_identity_and_text(docs).selectExpr(*IDENTITY, "binary(text) AS data")
    texts = texts.withColumn("digest", F.unhex(F.sha2("data", 256)))
    doc_digests = stage(
        texts.select(*IDENTITY, "digest", _estimate_row_bytes("data").alias("weight"))
    )
    distinct = stage(doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))

    texts, total_bytes = collapse_large_groups(texts, doc_digests, block_bytes)
    screening = ScreeningStep(
        similarity,
        choose_num_partitions(docs.sparkSession, total_bytes, block_bytes),
        crowd,
    )
    sets = stage(_screen_candidates(texts, distinct, screening))
    candidates = sets.filter("data IS NOT NULL")
    # Deletion neighborhoods double the size of each set.
    total_bytes = candidates.agg(F.sum(_estimate_row_bytes("data"))).first()[0]
    n_blocks = choose_num_partitions(docs.sparkSession, total_bytes, block_bytes // 2)
    candidates = stage(
        _find_leaders(candidates, LeaderSelectionStep(similarity, n_blocks))
    )
    initial_components = connected_components(
        _links_to_leaders(candidates, similarity, block_bytes)
    )
    members = stage(
        _assign_components_and_blocks(
            candidates, initial_components, n_blocks, block_bytes // 4
        )
    )
    links = _probe_missing_links(
        members, ProbingStep(similarity, n_blocks), block_bytes
    )
    roots = connected_components(links.union(initial_components)).withColumnRenamed(
        "node", "set_id"
    )

    sets = sets.select("digest", "set_id", "n_shingles").join(distinct, "digest")
    sets = sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    min_doc_ids = sets.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    sets = join_lookup(sets, min_doc_ids, ["root"]).select(
        "digest", "n_shingles", "smallest"
    )
    return join_lookup(doc_digests, sets, ["digest"]).selectExpr(
        *IDENTITY, "n_shingles", "if(n_shingles > 0, smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` equals their component id, unchanged.

    Rows with the same id and text are deduplicated, keeping the one whose JSON serialization sorts
    first. Different texts that share a retained id are all kept.
    """
    groups = near_duplicate_groups(docs, similarity)
    decisions = groups.groupBy(
        *IDENTITY, F.expr("component_id <=> doc_id AS stays")
    ).count()
    affected = stage(decisions.filter("count > 1 OR NOT stays"))
    joined, decision_col = join_findings(docs, affected)
    deduplicated = joined.filter(F.col(decision_col).isNull())
    if not affected.filter("stays").isEmpty():
        duplicates = joined.filter(F.col(decision_col)["stays"]).select(
            decision_col, F.struct("*").alias("row")
        )
        first_rows = duplicates.groupBy(decision_col).agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        deduplicated = deduplicated.union(first_rows.select("row.*"))
    return deduplicated.drop(decision_col)


def _screen_candidates(
    texts: DataFrame, distinct: DataFrame, step: ScreeningStep
) -> DataFrame:
    """Screen each text once, in its first copy's block. Copies are spread across blocks by id."""
    block = hash_bucket(step.n_blocks, "doc_id", "digest").alias("block")
    assigned_digests = distinct.select(block, "digest")

    def group_by_block():
        return texts.select(block, "digest", "data").groupBy("block")

    partial_stats = group_by_block().cogroup(assigned_digests.groupBy("block"))
    partial_stats = partial_stats.applyInArrow(
        lambda rows, digests: step.offer(rows, digests), step.census.schema
    )
    block_metadata = step.census.answers(partial_stats).unionByName(
        assigned_digests, allowMissingColumns=True
    )
    sets = group_by_block().cogroup(block_metadata.groupBy("block"))
    sets = sets.applyInArrow(
        lambda rows, metadata: step.judge(rows, metadata), SCREENED_SCHEMA
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _find_leaders(sets: DataFrame, step: LeaderSelectionStep) -> DataFrame:
    members = sets.select(
        hash_bucket(step.n_blocks, "digest").alias("block"),
        "set_id",
        _priority_key(1024 * F.col("typical"), 15, "digest"),
        "crowded",
        "data",
    )
    partial_stats = members.groupBy("block").applyInArrow(
        lambda rows: step.offer(rows), step.census.schema
    )
    cogrouped = members.groupBy("block").cogroup(
        step.census.answers(partial_stats).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, stats: step.choose(rows, stats), FOLLOWER_SCHEMA
    )


def _links_to_leaders(
    sets: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the verified links between followers and their leaders.

    A third of the corpus may follow one leader, so leaders are replicated to their followers'
    blocks to avoid skew.
    """
    followers = sets.filter("crowded AND leader != standing")
    leaders = sets.selectExpr("standing AS leader", "set_id AS b", "data AS other")
    leaders = followers.select("leader", "block").distinct().join(leaders, "leader")
    pairs = followers.join(leaders, ["leader", "block"])

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", block_bytes):
            is_similar = map(
                similarity.holds, batch["data"].to_pylist(), batch["other"].to_pylist()
            )
            yield batch.select(["a", "b"]).filter(list(is_similar))

    return pairs.selectExpr("set_id AS a", "b", "data", "other").mapInArrow(
        verify_pairs, LINK_SCHEMA
    )


def _assign_components_and_blocks(
    sets: DataFrame, components: DataFrame, n_blocks: int, part_bytes: int
) -> DataFrame:
    """Assign each set its current component, a priority based on component size, and a block.

    A leader's followers are packed into as few blocks as possible to limit probe fan-out.
    """
    part_counts = sets.groupBy("leader").agg(
        F.ceil(F.sum(_estimate_row_bytes("data")) / part_bytes).alias("n_parts")
    )
    sizes = components.groupBy(F.col("root").alias("component")).count()
    members = sets.select("set_id", "leader", "templated")
    members = members.join(components, F.expr("set_id = node"), "left")
    members = members.withColumn("component", F.coalesce("root", "set_id"))
    priority = _priority_key(F.log2(F.coalesce("count", F.lit(0)) + 1), 6, "component")
    members = join_lookup(
        join_lookup(members, sizes, ["component"]), part_counts, ["leader"]
    ).select(
        hash_bucket(n_blocks, "leader", hash_bucket(F.col("n_parts"), "set_id")).alias(
            "block"
        ),
        "set_id",
        "component",
        F.when(F.expr("templated AND count IS NULL"), LOWEST_PRIORITY)
        .otherwise(priority)
        .alias("standing"),
    )
    return members.join(sets.select("set_id", "data"), "set_id")


def _probe_missing_links(
    members: DataFrame, step: ProbingStep, block_bytes: int
) -> DataFrame:
    """Find the remaining links. Larger components have higher priority, so they probe less."""
    partial_stats = members.groupBy("block").applyInArrow(
        lambda rows: step.offer(rows), step.census.schema
    )
    probes = members.groupBy("block").cogroup(
        step.census.answers(partial_stats).groupBy("block")
    )
    probes = stage(
        probes.applyInArrow(
            lambda rows, stats: step.allocate(rows, stats), PROBE_SCHEMA
        )
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "keys", block_bytes):
            yield from step.ask(batch).to_batches()

    requests = probes.select("set_id", "standing", "keys").mapInArrow(
        build_requests, REQUEST_SCHEMA
    )
    routes = step.census.holders(partial_stats, requests).withColumnRenamed(
        "asker", "set_id"
    )
    probe_sizes = probes.select(
        "set_id",
        (_estimate_row_bytes("data") + _estimate_row_bytes("keys")).alias("weight"),
    )
    routes = stage(routes.join(probe_sizes, "set_id"))

    # Salt heavily probed blocks to spread their probes across several tasks.
    salt_counts = routes.groupBy("block").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_shifts")
    )
    build_side = members.filter(f"standing > {LOWEST_PRIORITY}").join(
        salt_counts, "block"
    )
    build_side = build_side.selectExpr(
        "*", "explode(sequence(0, n_shifts - 1)) AS shift"
    )
    probe_side = join_lookup(routes, salt_counts, ["block"]).select(
        "block", hash_bucket(F.col("n_shifts"), "set_id").alias("shift"), "set_id"
    )
    probe_side = probe_side.join(probes, "set_id").groupBy("block", "shift")
    cogrouped = build_side.groupBy("block", "shift").cogroup(probe_side)
    return cogrouped.applyInArrow(
        lambda build_rows, probe_rows: step.verify(build_rows, probe_rows), LINK_SCHEMA
    )


def _priority_key(score: Column, score_bits: int, tie_breaker: str) -> Column:
    """Build a non-negative sort key that orders by `score`, then by a hash of `tie_breaker`."""
    high_bits = F.shiftleft(
        F.least(score.cast("long"), F.lit(2**score_bits - 1)), 63 - score_bits
    )
    low_bits = F.shiftrightunsigned(F.xxhash64(tie_breaker), score_bits + 1)
    return high_bits.bitwiseOR(low_bits).alias("standing")


def _estimate_row_bytes(column: str) -> Column:
    return F.octet_length(column).cast("long") + ROW_OVERHEAD_BYTES
