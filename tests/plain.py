"""Simple, unoptimized Python reference implementations for validating the Spark jobs."""

import csv
import io
import re
import unicodedata
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from itertools import chain, combinations, product
from statistics import fmean

import numpy as np

POSITION_QUOTAS = {"PG": 2, "SG": 2, "SF": 2, "PF": 2, "C": 1}


def strip_accents(text):
    chars = unicodedata.normalize("NFD", text)
    return chars.translate(
        {ord(c): None for c in chars if unicodedata.category(c) == "Mn"}
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_closest_name(name, candidates):
    """Return (closest name, edit distance), or (None, None) if none is within two edits."""
    scored = [
        (edit_distance(name.lower(), other.lower()), other) for other in candidates
    ]
    distance, closest = min(scored, default=(3, None))
    return (closest, distance) if distance <= 2 else (None, None)


class TableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tables, self.text = [], None
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            span = (dict(attributes).get("colspan") or "").strip()
            self.text, self.span = "", max(int(span), 1) if span.isdigit() else 1

    def handle_data(self, data):
        if self.text is not None and not self.cdata_elem:
            self.text += data

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.tables[-1][-1] += [
                (tag, self.text.replace("\r\n", "\n").strip())
            ] * self.span
            self.text = None


def parse_table_rows(page_id, html):
    tables = TableParser(html or "").tables
    for table_idx, table in enumerate(tables):
        for row_idx, row in enumerate(table):
            is_header = {tag for tag, _ in row} == {"th"}
            yield page_id, len(tables), table_idx, row_idx, is_header, [
                text for _, text in row
            ]


def archived_lines(file):
    """Parse a daily stats CSV, returning no rows if its path does not match or it is corrupt."""
    match = re.search(r"Stats/stats_(\d{4}-\d\d-\d\d)\.csv\Z", file["file_path"])
    text = io.StringIO(file["csv_text"].removeprefix("\N{BOM}"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]

    def parse_int(field):
        if field and not (
            re.fullmatch(r"[+-]?\d+(\.0*)?", field) and abs(float(field)) < 2**31
        ):
            raise ValueError(field)
        return int(float(field)) if field else None

    try:
        source = (
            file["file_id"],
            file["league_id"],
            date.fromisoformat(match[1] if match else ""),
        )
        rows = [dict(zip(header, record, strict=True)) for record in records]
        return [
            (
                *source,
                *(
                    row.get(name) or None
                    for name in ("Starters", "Team", "Opp", "Loc", "MP")
                ),
                *(
                    parse_int(row.get(name))
                    for name in ("PTS", "TRB", "AST", "BLK", "STL", "TOV")
                ),
            )
            for row in rows
        ]
    except ValueError:
        return []


def iterate_ratings(games):
    """Yield (offense ratings, defense ratings, error) after 0, 1, ... iterations.

    Each game is an (offense, defense, score) tuple.
    """

    def mean_by_team(pairs):
        values = defaultdict(list)
        for team, value in pairs:
            values[team].append(value)
        return {team: fmean(team_values) for team, team_values in values.items()}

    offense, defense = mean_by_team((a, x) for a, _, x in games), mean_by_team(
        (b, x) for _, b, x in games
    )
    while True:
        yield offense, defense, 2 * sum(
            abs(2 * x - offense[a] - defense[b]) for a, b, x in games
        )
        offense, defense = (
            mean_by_team((a, x + (offense[a] - defense[b]) / 2) for a, b, x in games),
            mean_by_team((b, x + (defense[b] - offense[a]) / 2) for a, b, x in games),
        )


def rating_limit(games):
    """Compute the ratings after 2^24 iterations by repeatedly squaring the iteration matrix."""
    offense, defense, _ = next(iterate_ratings(games))
    rating_keys = [("o", team) for team in offense] + [("d", team) for team in defense]
    updates = np.zeros((len(rating_keys) + 1,) * 2)
    counts = np.zeros(len(rating_keys) + 1)
    for a, b, x in games:
        indices = [rating_keys.index(("o", a)), rating_keys.index(("d", b))]
        for idx in indices:
            updates[idx, [*indices, -1]] += [-0.5, -0.5, x]
            counts[idx] += 1
    iteration_matrix = np.eye(len(updates)) + updates / np.maximum(counts, 1)[:, None]
    limit = np.linalg.matrix_power(iteration_matrix, 2**24) @ [
        *offense.values(),
        *defense.values(),
        1,
    ]
    return dict(zip(offense, limit)), dict(zip(defense, limit[len(offense) :]))


def brute_force_best_lineup(players, quotas=POSITION_QUOTAS, cap=60_000):
    """Return the optimal lineup's player IDs, or None if no lineup is feasible.

    Each player is an (id, pos, salary, score) tuple.
    """
    per_position = [
        combinations(sorted(p for p in players if p[1] == pos), n)
        for pos, n in quotas.items()
    ]
    lineups = (list(chain(*parts)) for parts in product(*per_position))
    ranked = [
        (-sum(p[3] for p in x), sum(p[2] for p in x), [p[0] for p in x])
        for x in lineups
    ]
    return min((lineup for lineup in ranked if lineup[1] <= cap), default=[None])[-1]


def best_by_salary_table(players, quotas=POSITION_QUOTAS, cap=60_000):
    """Return the same result as `brute_force_best_lineup` using dynamic programming.

    Only the best lineup for each total salary is retained.
    """
    dp = {0: (0, ())}
    for pos, quota in quotas.items():
        by_count = [dp, *({} for _ in range(quota))]
        for player_id, _, salary, score in sorted(p for p in players if p[1] == pos):
            for count in range(quota, 0, -1):
                for total_salary, (neg_score, ids) in by_count[count - 1].items():
                    cost = total_salary + salary
                    candidate = (neg_score - score, (*ids, player_id))
                    if cost <= cap and candidate <= by_count[count].get(
                        cost, candidate
                    ):
                        by_count[count][cost] = candidate
        dp = by_count[-1]
    ranked = (
        (neg_score, total_salary, list(ids))
        for total_salary, (neg_score, ids) in dp.items()
    )
    return min(ranked, default=[None])[-1]


def build_portfolio(
    players, n_lineups, decay_pct=95, solver=best_by_salary_table, **constraints
):
    """Return player IDs for successive lineups, decaying selected players' scores each round."""
    lineups = []
    while len(lineups) < n_lineups and (ids := solver(players, **constraints)):
        lineups.append(ids)
        players = [
            (*p[:3], p[3] * decay_pct // 100) if p[0] in ids else p for p in players
        ]
    return lineups


def compute_principal_axes(vectors, n_components=5):
    mean = vectors.mean(0)
    axes = np.linalg.svd(vectors - mean, full_matrices=False)[2][:n_components]
    return mean, np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])


def within_ss(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def find_nearest_center(points, centers):
    return ((points[:, None] - np.asarray(centers)) ** 2).sum(2).argmin(1)


def estimate_min_inertia(points, k, n_init=25):
    """Return the lowest inertia over `n_init` randomly initialized runs of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(n_init):
        centers = rng.choice(points, k, replace=False)
        for _ in range(25):
            labels = find_nearest_center(points, centers)
            centers = [points[labels == label].mean(0) for label in set(labels)]
        inertias.append(within_ss(points, labels))
    return min(inertias)
