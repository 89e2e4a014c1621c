"""DuckDB SQL text that states the reproducible k-means and its reports in plain SQL.

These strings are the library's own cross-checks: the tests run them in DuckDB over the
same Parquet tables (registered as views under their table names) and compare the
results with the Spark jobs. The fit is unrolled round by round as materialised CTEs:
assign every row to its nearest centre (ties to the lower id), move each centre to the
mean of its rows, keep the centre of an empty cluster.
"""

from __future__ import annotations

from typing import Sequence

from segmenta.functions.labels import COARSE_ROLES, FINE_ROLES, NOT_DEFINED, POSITION_LABELS
from segmenta.schema import CARD_COLUMNS, OUTFIELD_SKILLS


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def recode_sql(col: str = "position") -> str:
    whens = " ".join(f"WHEN {quote(code)} THEN {quote(label)}" for code, label in POSITION_LABELS.items())
    return f"(CASE {col} {whens} ELSE {quote(NOT_DEFINED)} END)"


def role_sql(col: str = "position", taxonomy: dict | None = None) -> str:
    taxonomy = taxonomy or COARSE_ROLES
    whens = " ".join(
        f"WHEN {col} IN ({', '.join(quote(c) for c in codes)}) THEN {group}" for group, codes in taxonomy.items()
    )
    return f"(CASE {whens} ELSE NULL END)"


def fine_role_sql(col: str = "position") -> str:
    return role_sql(col, FINE_ROLES)


def distance_sql(row: str, centre: str, features: Sequence[str]) -> str:
    """Squared distance between two aliased rows, summed in feature order."""
    return _dist(row, centre, features)


def _dist(row: str, centre: str, features: Sequence[str]) -> str:
    terms = [f"(CAST({row}.{f} AS DOUBLE) - {centre}.{f}) * (CAST({row}.{f} AS DOUBLE) - {centre}.{f})"
             for f in features]
    return "(" + " + ".join(terms) + ")"


def complete_sql(features: Sequence[str], alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    return " AND ".join(f"{prefix}{f} IS NOT NULL" for f in features)


def lloyd_ctes(source: str, id_col: str, features: Sequence[str], ks: Sequence[int], rounds: int = 20,
               prefix: str = "") -> str:
    """CTE definitions (no WITH keyword) of the reproducible fit over ``source``.

    Defines ``{prefix}fit`` (rid, source columns), ``{prefix}centres`` (k, c, features) and
    ``{prefix}assign`` (rid, k, prediction, distance). ``source`` is a relation or a
    parenthesised query.
    """
    p = prefix
    feats = list(features)
    max_k = max(ks)
    ks_list = ", ".join(str(k) for k in sorted(ks))
    first = ", ".join(f"any_value(CAST({f} AS DOUBLE)) AS {f}" for f in feats)
    parts = [
        f"{p}fit AS MATERIALIZED (SELECT row_number() OVER () AS rid, s.* FROM {source} s "
        f"WHERE {complete_sql(feats, 's')})",
        f"{p}seeds AS MATERIALIZED (SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS c, * FROM "
        f"(SELECT {id_col} AS id, {first} FROM {p}fit GROUP BY {id_col} ORDER BY {id_col} LIMIT {max_k}))",
        f"{p}c0 AS MATERIALIZED (SELECT kk.k, s.c, {', '.join('s.' + f for f in feats)} FROM {p}seeds s "
        f"JOIN (SELECT unnest([{ks_list}])::INTEGER AS k) kk ON s.c < kk.k)",
    ]
    for r in range(1, rounds + 1):
        prev = f"{p}c{r - 1}"
        sums = ", ".join(f"sum(CAST(f.{f} AS DOUBLE)) / count(*) AS {f}" for f in feats)
        keep = ", ".join(f"coalesce(m.{f}, o.{f}) AS {f}" for f in feats)
        parts += [
            f"{p}d{r} AS MATERIALIZED (SELECT f.rid, o.k, struct_extract(min(struct_pack(d := "
            f"{_dist('f', 'o', feats)}, c := o.c)), 'c') AS p FROM {p}fit f, {prev} o GROUP BY f.rid, o.k)",
            f"{p}m{r} AS MATERIALIZED (SELECT d.k, d.p AS c, {sums} FROM {p}d{r} d JOIN {p}fit f "
            f"ON f.rid = d.rid GROUP BY d.k, d.p)",
            f"{p}c{r} AS MATERIALIZED (SELECT o.k, o.c, {keep} FROM {prev} o LEFT JOIN {p}m{r} m "
            f"ON m.k = o.k AND m.c = o.c)",
        ]
    last = f"{p}c{rounds}"
    parts += [
        f"{p}centres AS MATERIALIZED (SELECT * FROM {last})",
        f"{p}assign AS MATERIALIZED (SELECT rid, k, struct_extract(b, 'c') AS prediction, "
        f"struct_extract(b, 'd') AS distance FROM (SELECT f.rid, o.k, min(struct_pack(d := "
        f"{_dist('f', 'o', feats)}, c := o.c)) AS b FROM {p}fit f, {last} o GROUP BY f.rid, o.k))",
    ]
    return ",\n".join(parts)


def silhouette_ctes(features: Sequence[str], prefix: str = "") -> str:
    """Per-row silhouette ``{prefix}srow`` (rid, k, own, s) from the closed form; needs :func:`lloyd_ctes`."""
    p = prefix
    feats = list(features)
    mus = ", ".join(f"sum(CAST(f.{f} AS DOUBLE)) / count(*) AS {f}" for f in feats)
    sq = " + ".join(f"CAST(f.{f} AS DOUBLE) * CAST(f.{f} AS DOUBLE)" for f in feats)
    mu_sq = " + ".join(f"{f} * {f}" for f in feats)
    return ",\n".join([
        f"{p}cstats AS MATERIALIZED (SELECT a.k, a.prediction AS c, count(*) AS n, {mus}, sum({sq}) AS sq "
        f"FROM {p}assign a JOIN {p}fit f ON f.rid = a.rid GROUP BY a.k, a.prediction)",
        f"{p}cspread AS MATERIALIZED (SELECT *, greatest(sq / n - ({mu_sq}), 0.0) AS v FROM {p}cstats)",
        f"{p}rowd AS MATERIALIZED (SELECT a.rid, a.k, a.prediction AS own, s.c, s.n, "
        f"{_dist('f', 's', feats)} + s.v AS dm FROM {p}assign a JOIN {p}fit f ON f.rid = a.rid "
        f"JOIN {p}cspread s ON s.k = a.k)",
        f"{p}rows_s AS MATERIALIZED (SELECT rid, k, own, max(CASE WHEN c = own AND n > 1 THEN dm * n / (n - 1) END) AS a, "
        f"max(CASE WHEN c = own THEN n END) AS n_own, min(CASE WHEN c <> own THEN dm END) AS b "
        f"FROM {p}rowd GROUP BY rid, k, own)",
        f"{p}srow AS MATERIALIZED (SELECT rid, k, own, b, CASE WHEN n_own <= 1 OR a = b THEN 0.0 "
        f"ELSE (b - a) / greatest(a, b) END AS s FROM {p}rows_s)",
        f"{p}sil AS MATERIALIZED (SELECT k, CASE WHEN count(b) = 0 THEN NULL ELSE avg(s) END AS silhouette "
        f"FROM {p}srow GROUP BY k)",
    ])


def card_segments_ctes(k: int = 4, rounds: int = 20) -> str:
    """Fit, centres and assignment of R(k) over the cards, plus ``report`` rows (recoded, distinct)."""
    other = [c for c in CARD_COLUMNS if c != "position"]
    report_cols = ", ".join(f"f.{c}" for c in other)
    return lloyd_ctes("player_cards", "card_id", OUTFIELD_SKILLS, [k], rounds) + ",\n" + ",\n".join([
        "assigned AS MATERIALIZED (SELECT f.*, a.prediction, a.distance AS distance_from_center "
        "FROM fit f JOIN assign a ON a.rid = f.rid)",
        f"report AS MATERIALIZED (SELECT DISTINCT {report_cols}, {recode_sql('f.position')} AS position, "
        f"{role_sql('f.position')} AS role_group, {fine_role_sql('f.position')} AS fine_group, "
        "f.prediction, f.distance_from_center FROM assigned f)",
    ])


def with_segments(select: str, k: int = 4) -> str:
    return "WITH " + card_segments_ctes(k) + "\n" + select


def with_fit(select: str, source: str, id_col: str, features: Sequence[str], ks: Sequence[int],
             silhouette: bool = False) -> str:
    text = "WITH " + lloyd_ctes(source, id_col, features, ks)
    if silhouette:
        text += ",\n" + silhouette_ctes(features)
    return text + "\n" + select
