"""Entity resolution for player names and team codes across sources."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions.names import name_key
from slatewright.operators.groups import join_lookup, top_n_per_group

NAME_KEYS = ("league_id", "name_key")
# Placeholder for a team or position that is missing from every source.
UNKNOWN_POSITION = "UNK"


def with_name_key(df: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Add the `name_key` of `player_name`, after resolving aliases non-recursively."""
    aliases = name_aliases.selectExpr(
        "alias_name AS player_name", "player_name AS preferred_name"
    )
    resolved = df.join(aliases, "player_name", "left").selectExpr(
        "* EXCEPT (preferred_name)", "coalesce(preferred_name, player_name) AS spelling"
    )
    return resolved.withColumn("name_key", _name_key_expr("spelling")).drop("spelling")


def keyed_lines(box_scores: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Drop box-score lines with a null `player_name` and add `name_key`."""
    return with_name_key(box_scores.filter("player_name IS NOT NULL"), name_aliases)


def recode_teams(df: DataFrame, team_aliases: DataFrame, *columns: str) -> DataFrame:
    """Resolve each league's team aliases in `columns` non-recursively. Other codes pass through."""
    for column in columns:
        aliases = team_aliases.selectExpr(
            "league_id", f"alias_code AS {column}", "code AS recoded"
        )
        df = df.join(aliases, ["league_id", column], "left").selectExpr(
            f"* EXCEPT ({column}, recoded)", f"coalesce(recoded, {column}) AS {column}"
        )
    return df


def resolve_codes(
    projections: DataFrame, team_aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Map each team code in deduplicated projections to its canonical code and flag known teams."""
    code_counts = (
        projections.selectExpr("league_id", "explode(array(team, opp)) AS raw_code")
        .filter("raw_code IS NOT NULL")
        .groupBy("league_id", "raw_code")
        .agg(F.expr("count(*) AS n_uses"))
    )
    known_teams = teams.selectExpr("league_id", "code", "true AS listed").distinct()
    return (
        recode_teams(
            code_counts.selectExpr("*", "raw_code AS code"), team_aliases, "code"
        )
        .join(known_teams, ["league_id", "code"], "left")
        .selectExpr(
            "league_id", "raw_code", "code", "listed IS NOT NULL AS known", "n_uses"
        )
    )


def find_name_collisions(box_scores: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Find name keys that have multiple spellings or appear for multiple teams on the same day."""
    spellings = (
        keyed_lines(
            box_scores.select("league_id", "player_name").distinct(), name_aliases
        )
        .groupBy(*NAME_KEYS)
        .agg(F.expr("sort_array(collect_list(player_name)) AS spellings"))
    )
    team_conflicts = (
        keyed_lines(box_scores, name_aliases)
        .groupBy(*NAME_KEYS, "game_date")
        .agg(F.expr("min(team) != max(team) AS clash"))
        .filter("clash")
        .groupBy(*NAME_KEYS)
        .count()
    )
    return (
        spellings.join(team_conflicts, list(NAME_KEYS), "left")
        .selectExpr(*NAME_KEYS, "spellings", "coalesce(count, 0) AS n_clash_days")
        .filter("size(spellings) > 1 OR n_clash_days > 0")
    )


def with_most_common_position(
    stat_lines: DataFrame, projections: DataFrame
) -> DataFrame:
    """Add `pos`, the most frequent position for each name key in the deduplicated projections."""
    position_counts = projections.groupBy(*NAME_KEYS, "pos").count()
    most_common = top_n_per_group(
        position_counts, NAME_KEYS, [F.desc("count"), "pos"]
    ).select(*NAME_KEYS, "pos")
    return join_lookup(stat_lines, most_common, NAME_KEYS).fillna(
        {"pos": UNKNOWN_POSITION}
    )


@cache
def _name_key_expr(column: str) -> Column:
    """Return the name key expression for `column`.

    Cached because building it takes hundreds of JVM calls and streams need it every micro-batch.
    """
    return name_key(F.col(column))
