"""Jobs for playing style profiles, player similarity and archetype clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewright.operators import archetypes, stat_lines
from slatewright.operators.archetypes import N_AXES, NO_ARCHETYPE, StyleModel
from slatewright.operators.groups import (
    join_lookup,
    group_median,
    repartition_by_row_count,
    top_n_per_group,
)
from slatewright.operators.identity import NAME_KEYS, with_name_key
from slatewright.operators.kmeans import Clustering
from slatewright.operators.neighbors import find_nearest_neighbors
from slatewright.operators.stat_lines import PLAYER_KEYS
from slatewright.plans import views
from slatewright.plans.upkeep import upsert_box_scores
from slatewright.season import ALL_DAYS, ARCHETYPE_FIT_END, Days
from slatewright.session import checkpoint, materialize_as_parquet, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse

MATCHUP_KEYS = ["league_id", "opp", "archetype"]


def player_profiles(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Compute each productive player's mean stat line, both raw and normalized to unit length."""
    box_scores = Inputs(spark, data_dir).read("box_scores", days)
    return archetypes.build_profiles(stat_lines.named_lines(box_scores))


def similar_players(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS, count: int = 5
) -> DataFrame:
    """Find each productive player's nearest neighbors by playing style within the league."""
    vectors = _load_unit_profiles(spark, data_dir, days).toDF(
        "league_id", "name", "vector"
    )
    return find_nearest_neighbors(vectors, ["league_id"], count).withColumnRenamed(
        "name", "player_name"
    )


def pca_project(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Project each productive player's profile onto the first five principal components."""
    component_columns = (f"point[{axis}] AS pc{axis + 1}" for axis in range(N_AXES))
    return _project_profiles(_load_unit_profiles(spark, data_dir, days)).selectExpr(
        *PLAYER_KEYS, *component_columns
    )


def player_archetypes(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Fit and save the archetype model, and assign each player an archetype (-1 if unclustered)."""
    lines = stat_lines.named_lines(Inputs(spark, data_dir).read("box_scores", days))
    players = _with_archetypes(
        archetypes.summarize_players(lines), Warehouse(spark, warehouse)
    )
    return players.select(*PLAYER_KEYS, "clustered", "archetype")


def pages_to_archetypes(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert the box pages into the stored box scores, then profile and cluster their players."""
    store = Warehouse(spark, warehouse)
    table = upsert_box_scores(Inputs(spark, data_dir), store, days)
    page_game_count = F.expr("count_if(origin = 'page') AS n_page_games")
    box_scores = table.read(days)
    lines = repartition_by_row_count(
        box_scores, [*PLAYER_KEYS, "game_date", "team", "mp"], box_scores.count()
    )
    players = archetypes.summarize_players(
        stat_lines.named_lines(lines), page_game_count
    )
    return _with_archetypes(players, store).select(
        *PLAYER_KEYS, "n_games", "n_page_games", "profile", "clustered", "archetype"
    )


def archetype_matchups(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute the median player z-score for each archetype against each opponent."""
    _, zscores = _build_archetype_zscores(
        Inputs(spark, data_dir), Warehouse(spark, warehouse), days
    )
    player_names = F.expr("sort_array(collect_set(player_name)) AS players")
    return group_median(zscores, MATCHUP_KEYS, "perf", player_names)


def matchup_adjusted_projections(
    spark: SparkSession,
    data_dir: str,
    last_fit_day: date = ARCHETYPE_FIT_END,
    fit: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Adjust projections after `last_fit_day` by the archetype's performance against the opponent.

    Archetypes and matchups are fitted on the games up to `last_fit_day` and saved. If `fit` is
    false, those saved for that day by an earlier run are used. `box_name` is the most frequent
    spelling of the player's name in those games. Projections with no known matchup are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    styles = store.snapshot("player_styles")
    matchups = store.snapshot("style_matchups")
    label = str(last_fit_day)
    prediction_days = Days(last_fit_day + timedelta(1))
    if fit:
        players, zscores = _build_archetype_zscores(
            inputs, store, Days(last=last_fit_day)
        )
        run_concurrently(
            spark,
            lambda: styles.replace(players, label),
            lambda: matchups.replace(
                group_median(zscores, MATCHUP_KEYS, "perf"), label
            ),
        )
    spellings = with_name_key(styles.read(label), inputs.read("name_aliases"))
    top_spellings = top_n_per_group(
        spellings, NAME_KEYS, [F.desc("n_games"), "player_name"]
    )
    pool = views.with_actuals(
        inputs,
        views.oriented_projections(inputs, "fp", days=prediction_days),
        prediction_days,
    )
    pool = join_lookup(pool, top_spellings, NAME_KEYS).fillna(
        {"archetype": NO_ARCHETYPE}
    )
    projection_columns = ("slate_id", "player_id", "league_id", "opp", "fp")
    style_columns = ("player_name AS box_name", "std_fp", "archetype", "perf")
    return pool.join(matchups.read(label), MATCHUP_KEYS, "left").selectExpr(
        *projection_columns,
        *style_columns,
        "coalesce(fp + perf * std_fp, fp) AS adjusted_fp",
        "actual",
    )


def archetype_model_reuse(
    spark: SparkSession,
    data_dir: str,
    last_fit_day: date = ARCHETYPE_FIT_END,
    warehouse: str | None = None,
) -> DataFrame:
    """Fit and save the model up to `last_fit_day`; reload it to classify fit and later profiles."""
    store = Warehouse(spark, warehouse)
    train_profiles = _load_unit_profiles(spark, data_dir, Days(last=last_fit_day))
    holdout_profiles = player_profiles(
        spark, data_dir, Days(last_fit_day + timedelta(1))
    )
    profiles = train_profiles.selectExpr("'fit' AS period", "*").unionByName(
        holdout_profiles.selectExpr("'later' AS period", *train_profiles.columns)
    )
    model = load_model(store) if fit_and_save(train_profiles, store) else None
    return _classify_profiles(profiles, model).drop("unit_profile")


def archetype_count_sweep(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    counts: Sequence[int] = range(2, 13),
) -> DataFrame:
    """Fit k-means for each k in `counts`, and report the sums of squares and cluster sizes."""
    points = checkpoint(
        _project_profiles(_load_unit_profiles(spark, data_dir, days)).drop(
            "unit_profile"
        )
    )
    rows = [
        _summarize_clustering(clustering)
        for clustering in archetypes.fit_kmeans(points, counts).values()
    ]
    schema_ddl = "k int, n_players bigint, total_ss double, within_ss double, sizes array<bigint>"
    return _create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def fit_and_save(profiles: DataFrame, store: Warehouse) -> StyleModel | None:
    """Fit and save the PCA and k-means model, or return None if there are too few players."""
    model = archetypes.fit_archetypes(profiles)
    if model:
        snapshot = store.snapshot("archetype_model")
        snapshot.replace(
            _create_local_df(store.spark, [asdict(model)], snapshot.schema)
        )
    return model


def load_model(store: Warehouse) -> StyleModel:
    return StyleModel(**store.snapshot("archetype_model").read().first().asDict())


def _load_unit_profiles(
    spark: SparkSession, data_dir: str, days: Days | date
) -> DataFrame:
    return checkpoint(
        player_profiles(spark, data_dir, days).select(*PLAYER_KEYS, "unit_profile")
    )


def _project_profiles(profiles: DataFrame) -> DataFrame:
    model = archetypes.fit_pca(profiles)
    return model.project(profiles) if model else _empty_model_output(profiles)


def _classify_profiles(profiles: DataFrame, model: StyleModel | None) -> DataFrame:
    return (
        model.classify(model.project(profiles))
        if model
        else _empty_model_output(profiles)
    )


def _empty_model_output(profiles: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the model's output schema, for when there are too few players."""
    columns = ("array(0D) AS point", "0 AS archetype", "array(0D) AS center")
    return profiles.limit(0).selectExpr("*", *columns)


def _with_archetypes(players: DataFrame, store: Warehouse) -> DataFrame:
    """Fit and save the model on the players' summaries, and add `archetype` and `clustered`."""
    players = checkpoint(players.withColumn("clustered", F.isnotnull("unit_profile")))
    model = fit_and_save(players.where("clustered"), store)
    if not model:
        return players.withColumns(
            {"clustered": F.lit(False), "archetype": F.lit(NO_ARCHETYPE)}
        )
    players = model.classify(model.project(players)).drop("point", "center")
    return players.fillna({"archetype": NO_ARCHETYPE})


def _build_archetype_zscores(
    inputs: Inputs, store: Warehouse, days: Days | date
) -> tuple[DataFrame, DataFrame]:
    """Return players with their archetypes, and each stat line's z-score with its `MATCHUP_KEYS`."""
    lines = stat_lines.named_lines(inputs.read("box_scores", days))
    lines = materialize_as_parquet(
        lines.select(*PLAYER_KEYS, "opp", "fp_tenths", *archetypes.PROFILE_STATS)
    )
    players = _with_archetypes(
        archetypes.summarize_players(lines).drop("profile"), store
    )
    return players, stat_lines.with_zscores(lines, players).select(
        *MATCHUP_KEYS, "player_name", "perf"
    )


def _summarize_clustering(clustering: Clustering) -> dict:
    sizes = clustering.sizes
    centroids = clustering.means
    between_ss = sizes @ ((centroids - np.average(centroids, 0, sizes)) ** 2).sum(1)
    return {
        "k": len(sizes),
        "n_players": int(sizes.sum()),
        "total_ss": clustering.within_ss + between_ss,
        "within_ss": clustering.within_ss,
        "sizes": sorted(map(int, sizes), reverse=True),
    }


def _create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a local relation through Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
