"""Explicit schemas for all input and output tables. Schema inference is never used."""

INPUT_SCHEMAS = {
    "teams": "league_id bigint, city string, code string",
    "team_aliases": "league_id bigint, alias_code string, code string",
    "name_aliases": "alias_name string, player_name string",
    "raw_pages": """
        page_id bigint, league_id bigint, url string, kind string, game_date date,
        slate_id bigint, home string, fetched_at timestamp, http_status int, html string""",
    "stat_files": """
        file_id bigint, league_id bigint, file_path string, written_at timestamp,
        csv_text string""",
    "box_scores": """
        league_id bigint, game_date date, player_name string, team string, opp string,
        loc string, mp string, fg int, fga int, fg3 int, fg3a int, ft int, fta int, orb int,
        trb int, ast int, stl int, blk int, tov int, pf int, pts int, plus_minus int,
        loaded_at timestamp""",
    "team_games": """
        log_id bigint, league_id bigint, game_date date, offense string, defense string,
        score int, logged_at timestamp""",
    "projections": """
        slate_id bigint, player_id bigint, league_id bigint, game_date date, player_name string,
        pos string, team string, opp string, game string, fp double, salary int,
        fp_value double, mins double, pts double, reb double, ast double, stl double,
        blk double, tov double, loaded_at timestamp""",
    "entered_lineups": "slate_id bigint, round_no int, player_id bigint, saved_at timestamp",
}

_STAT_LINE = (
    "mp string, pts int, trb int, ast int, blk int, stl int, tov int, fp double"
)
_BOX_LINE = f"""
    league_id bigint, game_date date, player_name string, team string, opp string, loc string,
    {_STAT_LINE}"""
_PAGE_BOX_LINE = f"""
    league_id bigint, game_date date, page_id bigint, loc string, team string, opp string,
    row_idx int, player_name string, {_STAT_LINE}, home string,
    other_stats map<string, string>"""
_PROJECTED_STATS = """
    fp double, salary int, fp_value double, mins double, pts double, reb double, ast double,
    stl double, blk double, tov double"""
_LOG_ENTRY = """
    league_id bigint, game_date date, offense string, log_id bigint, defense string, score int"""
_PARSED_PAGE = """
    page_id bigint, league_id bigint, url string, kind string, game_date date, home string,
    fetched_at timestamp, http_status int, page_problem string,
    grids array<array<struct<texts: array<string>, spans: array<bigint>>>>"""
_RATINGS = "league_id bigint, as_of date, team string, ortg double, drtg double"
# Struct representation of a Spark ML vector.
_VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
_PAGE_PICK = """
    page_id bigint, round_no int, row_idx int, slate_id bigint, game_date date,
    player_name string, pos string"""

# Partitioned tables as (partition column, schema DDL). Streaming jobs maintain the `live_` tables.
TABLE_SPECS = {
    "page_games": (
        "game_date",
        """page_id bigint, table_idx int, league_id bigint, game_date date, home string,
        away string, home_score int, away_score int""",
    ),
    "page_box_scores": ("game_date", _PAGE_BOX_LINE),
    "page_projections": (
        "game_date",
        f"""page_id bigint, row_idx int, league_id bigint, slate_id bigint, game_date date,
        player_name string, pos string, team string, opp string, game string, {_PROJECTED_STATS},
        is_pg int, is_sg int, is_sf int, is_pf int, is_c int""",
    ),
    "page_lineups": ("game_date", f"{_PAGE_PICK}, fp double, salary int"),
    "page_features": (
        "game_date",
        f"""{_PAGE_PICK}, league_id bigint, {_PROJECTED_STATS}, team string, opp string, loc string,
        ortg double, drtg double, games double, l_ortg double, l_drtg double, dscore double""",
    ),
    "box_scores": (
        "game_date",
        f"{INPUT_SCHEMAS['box_scores']}, fp double, origin string",
    ),
    "box_history": (
        "game_date",
        f"origin string, file_id bigint, {_BOX_LINE}, loaded_at timestamp",
    ),
    "projections": (
        "game_date",
        f"{INPUT_SCHEMAS['projections']}, row_idx int, origin string",
    ),
    "game_log": ("game_date", f"{INPUT_SCHEMAS['team_games']}, added boolean"),
    "daily_rosters": (
        "game_date",
        "league_id bigint, game_date date, name_key string, team string, last_date date",
    ),
    "lineups": (
        "game_date",
        """slate_id bigint, round_no int, player_id bigint, league_id bigint, game_date date,
        name_key string, pos string, team string, opp string, loc string, fp double,
        salary int""",
    ),
    "lineup_sheets": (
        "game_date",
        """league_id bigint, game_date date, slate_id bigint, round_no int, pg_1 bigint,
        pg_2 bigint, sg_1 bigint, sg_2 bigint, sf_1 bigint, sf_2 bigint, pf_1 bigint, pf_2 bigint,
        c_1 bigint, total_fp double, total_salary bigint""",
    ),
    "ratings": ("as_of", _RATINGS),
    "fantasy_defense": (
        "as_of",
        "league_id bigint, as_of date, defense string, drtg double",
    ),
    "rating_store": (
        "as_of",
        f"{_RATINGS}, dscore double, old_dscore double, run_no int",
    ),
    "encoded_games": (
        "game_date",
        f"""league_id bigint, game_date date, offense string, defense string, width int,
        offense_index int, defense_index int, offense_vector {_VECTOR}, defense_vector {_VECTOR}""",
    ),
    "imported_lineups": (
        "game_date",
        """league_id bigint, game_date date, round_no int, name_key string, pos string,
        team string, opp string, fp double, salary int""",
    ),
    "imported_fantasy_defense": (
        "game_date",
        "league_id bigint, game_date date, defense string, drtg double",
    ),
    "live_urls": (
        "bucket",
        """league_id bigint, url string, fetched_at timestamp, page_id bigint, game_date date,
        bucket int""",
    ),
    "live_scoreboards": ("game_date", _PARSED_PAGE),
    "live_box_pages": ("game_date", _PARSED_PAGE),
    "live_box_scores": ("game_date", _PAGE_BOX_LINE),
    "live_lineups": (
        "game_date",
        """league_id bigint, url string, fetched_at timestamp, page_id bigint, slate_id bigint,
        game_date date, picks array<struct<
            row_idx: int, player_name: string, pos: string, fp: double, salary: int>>""",
    ),
    "live_game_log": ("game_date", _LOG_ENTRY),
    "live_ratings": ("as_of", _RATINGS),
    "live_roster": (
        "batches",
        "league_id bigint, name_key string, team string, last_date date, batches string",
    ),
    "live_seen_lines": (
        "load_date",
        f"{INPUT_SCHEMAS['box_scores']}, batch_id bigint, load_date date",
    ),
    "live_team_totals": (
        "game_date",
        """league_id bigint, game_date date, team string, n_rows bigint, n_late bigint,
        sum_tenths bigint, batch_id bigint""",
    ),
    "live_fp_allowed": (
        "as_of",
        """league_id bigint, as_of date, defense string, day_bits bigint, sum_tenths bigint,
        batch_id bigint""",
    ),
    "live_baselines": (
        "batches",
        """league_id bigint, player_name string, n_games bigint, sum_tenths bigint,
        sum_squares decimal(38, 0), batches string""",
    ),
    "live_match_sides": (
        "game_date",
        """league_id bigint, game_date date, name_key string, slate_id bigint, player_id bigint,
        fp double, fp_tenths bigint""",
    ),
    "live_matches": (
        "game_date",
        """slate_id bigint, player_id bigint, league_id bigint, game_date date, name_key string,
        fp double, actual double, fp_error double""",
    ),
}

# Tables whose history is corrected per league, so their date partitions are bucketed by league.
LEAGUE_BUCKETED_TABLES = (
    "box_scores",
    "game_log",
    "projections",
    "rating_store",
    "page_box_scores",
)
# Tables rewritten by streaming jobs. Micro-batches are small and frequent, so bucketing is opt-in.
LIVE_LEAGUE_BUCKETED_TABLES = (
    "live_box_scores",
    "live_lineups",
    "live_game_log",
    "live_ratings",
    "live_team_totals",
    "live_fp_allowed",
    "live_matches",
)

# Tables that are fully replaced on each write.
SNAPSHOT_SCHEMAS = {
    "teams": INPUT_SCHEMAS["teams"],
    "roster": "league_id bigint, name_key string, team string, last_date date",
    "compacted_game_log": f"{_LOG_ENTRY}, n_copies bigint, revised boolean, mirrored boolean",
    "archetype_model": """
        mean array<double>, axes array<array<double>>, centers array<array<double>>""",
    "player_styles": """
        league_id bigint, player_name string, n_games bigint, std_fp double, archetype int""",
    "style_matchups": "league_id bigint, opp string, archetype int, n_rows bigint, perf double",
    "imported_roster": "league_id bigint, name_key string, team string",
    "page_accounts": """
        page_id bigint, league_id bigint, kind string, game_date date, status string,
        n_rows bigint""",
}

# Rejected records from any job. `source_id` identifies the source page, file, slate or log entry.
QUARANTINE_SCHEMA = (
    "league_id bigint, game_date date, source_id bigint, reason string, detail string"
)


def file_format(table_name: str) -> str:
    """Return the storage format: CSV for tables that users open manually, otherwise Parquet."""
    return "csv" if table_name in ("teams", "roster", "lineup_sheets") else "parquet"
