"""Reference statements in DuckDB SQL for the jobs whose result SQL can state.

Each statement reads the input tables as views named ``energy_submissions``,
``weather_station_years`` and ``landed_pages`` and returns what the Spark job
of the same name returns, written independently as plain SQL. The tests run
both and compare them.
"""

from __future__ import annotations

from meterline import config as C

_S = C.SENTINEL.replace("'", "''")


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = '{_S}')"


def _title(col: str) -> str:
    run = "r"
    fix = (
        f"CASE WHEN regexp_matches({run}, '^\\p{{L}}') THEN "
        f"(CASE WHEN length(upper({run}[1])) = 1 THEN upper({run}[1]) ELSE {run}[1] END) || lower({run}[2:]) "
        f"ELSE {run} END"
    )
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"array_to_string(list_transform(regexp_extract_all({col}, '(\\p{{L}}+|[^\\p{{L}}]+)'), lambda {run}: {fix}), '') END"
    )


_FAILED_RULE = (
    "CASE "
    + " ".join(f"WHEN {_missing(f)} THEN '{f}'" for f in C.SENTINEL_RULE_FIELDS)
    + " "
    + " ".join(f"WHEN ({f} IS NULL OR {f} = 'Yes') THEN '{f}'" for f in C.FLAG_RULE_FIELDS)
    + " END"
)

FIRST_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_year, property_id ORDER BY source_order) AS rn_
  FROM energy_submissions) WHERE rn_ = 1
"""

def _type_labels(first_sql: str) -> str:
    return f"""
SELECT raw_label, n_rows,
  CASE WHEN collapsed = '{C.FRENCH_LABEL}' THEN '{C.FRENCH_LABEL_FIX}' ELSE collapsed END AS final_label
FROM (
  SELECT primary_property_type AS raw_label, count(*) AS n_rows,
    CASE WHEN count(*) <= {C.RARE_TYPE_MAX_ROWS} THEN '{C.OTHER_LABEL}' ELSE primary_property_type END AS collapsed
  FROM ({first_sql}) GROUP BY primary_property_type)
"""


TYPE_LABELS_SQL = _type_labels(FIRST_SUBMISSIONS_SQL)

WEATHER_MEANS_SQL = """
SELECT year, avg(CDD)::DOUBLE AS CDD, avg(HDD)::DOUBLE AS HDD, avg(MeanMaxTemp) AS MeanMaxTemp,
  avg(MeanMinTemp) AS MeanMinTemp, count(*) AS n_rows
FROM weather_station_years GROUP BY year
"""


def _clean_select() -> str:
    parts = []
    for name, raw, kind in C.CLEAN_FIELDS:
        src = "l.final_label" if name == C.TYPE_COLUMN else f"f.{raw}"
        if kind == "year":
            expr = f"TRY_CAST(substr({src}, 1, 4) AS INTEGER)"
        elif kind == "int":
            expr = f"TRY_CAST({src} AS INTEGER)"
        elif kind == "double":
            expr = f"TRY_CAST({src} AS DOUBLE)"
        elif kind == "title":
            expr = _title(src)
        elif kind == "parking":
            expr = f"CASE WHEN {_missing(src)} THEN 0.0 ELSE TRY_CAST({src} AS DOUBLE) END"
        elif kind == "leed":
            expr = f"CASE WHEN {_missing(src)} THEN 0 ELSE 1 END"
        else:
            expr = src
        parts.append(f"{expr} AS {name}")
    return ", ".join(parts)


def _before_cutoff(first_sql: str) -> str:
    return f"""
SELECT c.*, w.CDD, w.HDD, w.MeanMaxTemp, w.MeanMinTemp FROM (
  SELECT {_clean_select()}
  FROM ({first_sql}) f
  LEFT JOIN ({_type_labels(first_sql)}) l ON f.primary_property_type IS NOT DISTINCT FROM l.raw_label
  WHERE ({_FAILED_RULE}) IS NULL
    AND f.natural_gas_use_kbtu IS NOT NULL AND f.electricity_use_grid_purchase IS NOT NULL
) c LEFT JOIN ({WEATHER_MEANS_SQL}) w ON w.year = c.year
"""


BEFORE_CUTOFF_SQL = _before_cutoff(FIRST_SUBMISSIONS_SQL)

CLEAN_PANEL_SQL = f"SELECT * FROM ({BEFORE_CUTOFF_SQL}) WHERE site_eui < {C.EUI_CUTOFF}"

MODEL_YEARS_SQL = f"SELECT * FROM ({CLEAN_PANEL_SQL}) WHERE year IN {tuple(C.MODEL_YEARS)}"

_FUNNEL = ", ".join(
    f"({i + 1}, '{s}')" for i, s in enumerate(("raw", "first_submission", "quality_filter", "fuel_not_null", "eui_cutoff"))
)

CLEANING_FUNNEL_SQL = f"""
WITH f AS ({FIRST_SUBMISSIONS_SQL}),
counts AS (
  SELECT dataset_year,
    (SELECT count(*) FROM energy_submissions r WHERE r.dataset_year = f.dataset_year) AS raw,
    count(*) AS first_submission,
    count(*) FILTER (WHERE ({_FAILED_RULE}) IS NULL) AS quality_filter,
    count(*) FILTER (WHERE ({_FAILED_RULE}) IS NULL AND natural_gas_use_kbtu IS NOT NULL
                       AND electricity_use_grid_purchase IS NOT NULL) AS fuel_not_null,
    count(*) FILTER (WHERE ({_FAILED_RULE}) IS NULL AND natural_gas_use_kbtu IS NOT NULL
                       AND electricity_use_grid_purchase IS NOT NULL
                       AND TRY_CAST(site_eui_kbtu_ft AS DOUBLE) < {C.EUI_CUTOFF}) AS eui_cutoff
  FROM f GROUP BY dataset_year)
SELECT s.stage_no, s.stage, c.dataset_year,
  CASE s.stage WHEN 'raw' THEN raw WHEN 'first_submission' THEN first_submission
    WHEN 'quality_filter' THEN quality_filter WHEN 'fuel_not_null' THEN fuel_not_null
    ELSE eui_cutoff END AS rows_left
FROM counts c CROSS JOIN (VALUES {_FUNNEL}) s(stage_no, stage)
"""


def _box_sql(source: str, value: str, group: str) -> str:
    return f"""
WITH src AS ({source}),
q AS (SELECT {group} AS grp, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
        quantile_cont({value}, 0.75) AS q3, count({value}) AS n_rows
      FROM src WHERE {value} IS NOT NULL GROUP BY {group}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.grp, q1, median, q3,
  (SELECT min(s.{value}) FROM src s WHERE s.{group} IS NOT DISTINCT FROM f.grp AND s.{value} >= f.lo) AS lower_whisker,
  (SELECT max(s.{value}) FROM src s WHERE s.{group} IS NOT DISTINCT FROM f.grp AND s.{value} <= f.hi) AS upper_whisker,
  (SELECT count(*) FROM src s WHERE s.{group} IS NOT DISTINCT FROM f.grp AND (s.{value} < f.lo OR s.{value} > f.hi)) AS n_outliers,
  n_rows
FROM f
"""


def _summary_sql(source: str, columns: tuple[str, ...], with_rows: bool) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, min({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, "
            f"max({v}) AS max, count(*) FILTER (WHERE {c} IS NULL) AS n_null"
            + (", count(*) AS n_rows" if with_rows else "")
            + " FROM src"
        )
    return f"WITH src AS ({source}) " + " UNION ALL ".join(parts)


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NULL OR {b} IS NULL) > 0 THEN NULL "
        f"WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL "
        f"ELSE covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"
    )


def _correlation_sql() -> str:
    cols = C.CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            r = _pearson(f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)")
            if a == b:
                r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE 1.0 END"
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {r} AS r FROM src")
    return f"WITH src AS ({MODEL_YEARS_SQL}) " + " UNION ALL ".join(parts)


def _table_profile_sql() -> str:
    types = {"string": "string", "title": "string", "year": "int", "int": "int", "double": "double",
             "parking": "double", "leed": "int"}
    cols = [(n, types[k]) for n, _, k in C.CLEAN_FIELDS] + [(m, "double") for m in C.WEATHER_MEASURES]
    parts = [
        f"SELECT {i + 1} AS position, '{n}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {n} IS NULL) AS n_null, count(DISTINCT {n}) AS n_distinct FROM src"
        for i, (n, t) in enumerate(cols)
    ]
    return f"WITH src AS ({CLEAN_PANEL_SQL}) " + " UNION ALL ".join(parts)


def _missing_report_sql() -> str:
    parts = [
        f"SELECT dataset_year, '{f}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {f} = '{_S}') AS n_sentinel FROM energy_submissions GROUP BY dataset_year"
        for f in C.RAW_FIELDS
    ]
    return " UNION ALL ".join(parts)


def _wide_years(source: str) -> str:
    cols = ", ".join(f"max(CASE WHEN year = {y} THEN site_eui END) AS eui_{y}" for y in C.PANEL_YEARS)
    return f"SELECT property_id, {cols} FROM ({source}) GROUP BY property_id"


_TOP20 = f"""
SELECT property_id, year, site_eui, rnk AS rank FROM (
  SELECT property_id, year, site_eui, rank() OVER (ORDER BY site_eui DESC) AS rnk
  FROM ({BEFORE_CUTOFF_SQL}) WHERE site_eui IS NOT NULL) WHERE rnk <= 20
"""

_GFA_CLASS = (
    "CASE WHEN property_gfa <= 53900 THEN 1 WHEN property_gfa <= 80000 THEN 2 "
    "WHEN property_gfa <= 135575 THEN 3 WHEN property_gfa IS NOT NULL THEN 4 END"
)

_FIELDS = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in C.RAW_FIELDS)

FETCH_RANKS_SQL = """
SELECT *, usable AND pos_ = 1 AS is_read, max(usable::INTEGER) OVER (PARTITION BY dataset_year, page_no) = 1 AS page_recovered
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_year, page_no ORDER BY usable DESC, fetched_at DESC, page_id DESC) AS pos_
  FROM (
    SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
        ELSE false END, false) AS usable
    FROM landed_pages))
"""

LANDED_RECORDS_SQL = f"""
SELECT dataset_year, page_no, (u.i - 1)::INTEGER AS record_no, page_id, {_FIELDS}
FROM (SELECT dataset_year, page_no, page_id, CASE WHEN is_read THEN json_extract(body, '$[*]') END AS els
      FROM ({FETCH_RANKS_SQL}) WHERE is_read) p,
  LATERAL (SELECT unnest(range(1, len(p.els) + 1)) AS i) u,
  LATERAL (SELECT p.els[u.i] AS e) x
"""

LANDED_FIRST_SQL = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_year, property_id ORDER BY page_no, record_no) AS rn_
  FROM ({LANDED_RECORDS_SQL})) WHERE rn_ = 1
"""

CLEAN_LANDED_SQL = f"SELECT * FROM ({_before_cutoff(LANDED_FIRST_SQL)}) WHERE site_eui < {C.EUI_CUTOFF}"

_TRAILING = " UNION ALL ".join(
    f"SELECT (SELECT count(*) FROM lv) + {i + 1} AS position, '{c}' AS design_column, 'numeric' AS kind"
    for i, c in enumerate(C.TRAILING_NUMERIC)
)

DESIGN_COLUMNS_SQL = f"""
WITH lv AS (SELECT DISTINCT primary_property_type AS l FROM ({MODEL_YEARS_SQL}) WHERE primary_property_type IS NOT NULL),
ranked AS (SELECT l, row_number() OVER (ORDER BY l COLLATE "binary") AS r FROM lv)
SELECT 1 AS position, 'year' AS design_column, 'numeric' AS kind
UNION ALL SELECT r AS position, '{C.TYPE_COLUMN}' || l AS design_column, 'indicator' AS kind FROM ranked WHERE r > 1
UNION ALL {_TRAILING}
"""

PEERS_SQL = f"""
WITH p AS (SELECT property_id, year, site_eui, property_gfa, primary_property_type AS kind, {_GFA_CLASS} AS class FROM ({CLEAN_PANEL_SQL})),
g AS (
  SELECT property_id, year, count(*) OVER all_peers AS n_peers, quantile_cont(site_eui, 0.5) OVER all_peers AS peer_median,
    rank() OVER (PARTITION BY year, kind, class ORDER BY site_eui) - 1 AS lower
  FROM p WHERE kind IS NOT NULL AND class IS NOT NULL WINDOW all_peers AS (PARTITION BY year, kind, class))
SELECT p.property_id, p.year, site_eui, n_peers, peer_median,
  CASE WHEN n_peers > 1 THEN lower / (n_peers - 1) END AS share_lower,
  CASE WHEN peer_median IS NOT NULL THEN greatest(site_eui - peer_median, 0) * property_gfa END AS saving
FROM p LEFT JOIN g ON p.property_id = g.property_id AND p.year = g.year
"""

_PAIRED = ", ".join(
    f"sum({side}.{column}) AS {name}_{when}"
    for name, column in (("energy", "site_energy_use"), ("ghg", "total_ghg_emissions"), ("gfa", "property_gfa"))
    for side, when in (("b", "before"), ("a", "after"))
)
LIKE_FOR_LIKE_SQL = f"""
WITH p AS (SELECT * FROM ({CLEAN_PANEL_SQL}) WHERE site_energy_use IS NOT NULL AND property_gfa IS NOT NULL AND total_ghg_emissions IS NOT NULL),
s AS (
  SELECT a.year, grouping(a.primary_property_type) = 1 AS is_total, a.primary_property_type, count(*) AS n_properties, {_PAIRED}
  FROM p a JOIN p b ON a.property_id = b.property_id AND a.year = b.year + 1
  GROUP BY GROUPING SETS ((a.year, a.primary_property_type), (a.year)))
SELECT *, energy_before / nullif(gfa_before, 0) AS eui_before, energy_after / nullif(gfa_after, 0) AS eui_after,
  energy_after / nullif(gfa_after, 0) / nullif(energy_before / nullif(gfa_before, 0), 0) - 1 AS eui_change
FROM s
"""

_BOTH_KNOWN = "FILTER (WHERE site_energy_use IS NOT NULL AND property_gfa IS NOT NULL)"
TOTALS_SQL = f"""
SELECT grouping(year) = 1 AS all_years, grouping(borough) = 1 AS all_boroughs, grouping(primary_property_type) = 1 AS all_types,
  year, borough, primary_property_type, count(*) AS n_rows, count(DISTINCT property_id) AS n_properties,
  sum(site_energy_use) AS energy, sum(total_ghg_emissions) AS ghg, sum(property_gfa) AS gfa,
  sum(site_energy_use) {_BOTH_KNOWN} / nullif(sum(property_gfa) {_BOTH_KNOWN}, 0) AS eui
FROM ({CLEAN_PANEL_SQL}) GROUP BY CUBE (year, borough, primary_property_type)
"""

_RAW_TEXTS = ", ".join(f"('{f}', {f})" for f in C.RAW_FIELDS if f != "property_id")
REVISIONS_SQL = f"""
WITH v AS (SELECT dataset_year, property_id, source_order, field, value FROM energy_submissions, LATERAL (VALUES {_RAW_TEXTS}) AS t(field, value)),
w AS (
  SELECT *, row_number() OVER h > 1 AND value IS DISTINCT FROM lag(value) OVER h AS changed
  FROM v WINDOW h AS (PARTITION BY dataset_year, property_id, field ORDER BY source_order))
SELECT dataset_year, property_id, field, count(*) AS n_submissions, count_if(changed) AS n_changes,
  list(value ORDER BY source_order)[1] AS first_value, list(value ORDER BY source_order)[-1] AS last_value,
  {_missing('first_value')} AND NOT {_missing('last_value')} AS fills_gap
FROM w GROUP BY dataset_year, property_id, field HAVING count_if(changed) > 0
"""

QUARANTINE_SQL = f"""SELECT page_id, dataset_year, page_no, http_status,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN NOT usable THEN 'bad_json' ELSE 'superseded' END
          AS reason, page_recovered FROM ({FETCH_RANKS_SQL}) WHERE NOT is_read"""

STATEMENTS: dict[str, str] = {
    "submission_revisions": REVISIONS_SQL,
    "design_columns": DESIGN_COLUMNS_SQL,
    "parse_landed_pages": LANDED_RECORDS_SQL,
    "stream_landed_pages": LANDED_RECORDS_SQL,
    "stream_submission_counts": """SELECT dataset_year, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
        count(*) AS n_rows, count(DISTINCT property_id) AS n_properties FROM energy_submissions GROUP BY 1, 2""",
    "page_fetch_quarantine": QUARANTINE_SQL,
    "landed_quarantine_stream": QUARANTINE_SQL,
    "clean_landed_year": CLEAN_LANDED_SQL,
    "stream_clean_upsert": f"""SELECT * FROM ({CLEAN_PANEL_SQL}) c WHERE NOT EXISTS (
          SELECT 1 FROM ({CLEAN_LANDED_SQL}) n WHERE n.property_id = c.property_id AND n.year IS NOT DISTINCT FROM c.year)
        UNION ALL SELECT * FROM ({CLEAN_LANDED_SQL})""",
    "upsert_clean_panel": f"""SELECT * FROM ({CLEAN_PANEL_SQL}) c WHERE NOT EXISTS (
          SELECT 1 FROM ({CLEAN_LANDED_SQL}) n WHERE n.property_id = c.property_id AND n.year IS NOT DISTINCT FROM c.year)
        UNION ALL SELECT * FROM ({CLEAN_LANDED_SQL})""",
    "clean_disclosures": CLEAN_PANEL_SQL,
    "dedup_first_submission": f"""SELECT source_order, dataset_year, property_id, site_eui_kbtu_ft, energy_star_score,
        primary_property_type, year_ending, fetched_at FROM ({FIRST_SUBMISSIONS_SQL})""",
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "weather_year_means": WEATHER_MEANS_SQL,
    "quality_filter_rows": f"""SELECT source_order, dataset_year, property_id, ({_FAILED_RULE}) IS NULL AS passes,
        {_FAILED_RULE} AS failed_rule FROM energy_submissions""",
    "rare_type_labels": TYPE_LABELS_SQL,
    "place_title_case": f"""SELECT field, raw_value, {_title('raw_value')} AS title_value, count(*) AS n_rows FROM (
        SELECT 'borough' AS field, borough AS raw_value FROM energy_submissions
        UNION ALL SELECT 'city', city FROM energy_submissions) WHERE raw_value IS NOT NULL GROUP BY field, raw_value""",
    "leed_parking_defaults": f"""SELECT source_order,
        CASE WHEN {_missing('leed_us_project_id')} THEN 0 ELSE 1 END AS leed_project,
        CASE WHEN {_missing('parking_gross_floor_area')} THEN 0.0 ELSE TRY_CAST(parking_gross_floor_area AS DOUBLE) END
          AS parking_gfa FROM energy_submissions""",
    "floor_area_class": f"SELECT property_id, year, property_gfa, {_GFA_CLASS} AS gfa_class FROM ({CLEAN_PANEL_SQL})",
    "fuel_null_drops": f"""SELECT source_order, dataset_year, property_id,
        CASE WHEN natural_gas_use_kbtu IS NULL AND electricity_use_grid_purchase IS NULL THEN 'both'
             WHEN natural_gas_use_kbtu IS NULL THEN 'gas' ELSE 'electricity' END AS missing
        FROM ({FIRST_SUBMISSIONS_SQL}) WHERE ({_FAILED_RULE}) IS NULL
          AND (natural_gas_use_kbtu IS NULL OR electricity_use_grid_purchase IS NULL)""",
    "eui_cutoff_drops": f"""SELECT property_id, year, site_eui, primary_property_type FROM ({BEFORE_CUTOFF_SQL})
        WHERE site_eui >= {C.EUI_CUTOFF}""",
    "eui_top20_rows": _TOP20,
    "outlier_history": _wide_years(
        f"SELECT * FROM ({BEFORE_CUTOFF_SQL}) WHERE property_id IN (SELECT property_id FROM ({_TOP20}))"
    ),
    "eui_by_year_wide": f"""SELECT *, ({' + '.join(f'(eui_{y} IS NOT NULL)::INTEGER' for y in C.PANEL_YEARS)}) AS n_years
        FROM ({_wide_years(CLEAN_PANEL_SQL)})""",
    "export_clean_csv": f"""SELECT property_id, year, property_name, city, site_eui, natural_gas_use, MeanMinTemp
        FROM ({CLEAN_PANEL_SQL})""",
    "eui_summary": _summary_sql(BEFORE_CUTOFF_SQL, ("site_eui",), True).replace("SELECT 'site_eui' AS column_name, ", "SELECT "),
    "numeric_column_summary": _summary_sql(CLEAN_PANEL_SQL, C.CLEAN_NUMERIC_COLUMNS, False),
    "table_profile": _table_profile_sql(),
    "type_profile": f"""SELECT row_number() OVER (ORDER BY n_rows DESC, primary_property_type ASC NULLS LAST) AS position,
        primary_property_type, mean_eui, n_rows FROM (
          SELECT primary_property_type, round_even(avg(site_eui::DECIMAL(28,8)), 1)::DOUBLE AS mean_eui,
            count(*) AS n_rows FROM ({MODEL_YEARS_SQL}) GROUP BY primary_property_type)""",
    "floor_area_profile": f"""SELECT {_GFA_CLASS} AS gfa_class, round_even(avg(site_eui::DECIMAL(28,8)), 1)::DOUBLE AS mean_eui,
        count(*) AS n_rows FROM ({MODEL_YEARS_SQL}) GROUP BY 1""",
    "correlation_matrix": _correlation_sql(),
    "target_correlations": f"""SELECT row_number() OVER (ORDER BY abs(r) DESC, column_a) AS position, column_a AS feature, r
        FROM ({_correlation_sql()}) WHERE column_b = 'site_eui' AND r IS NOT NULL""",
    "type_order_by_median": f"""SELECT row_number() OVER (ORDER BY median_eui, primary_property_type) AS position,
        primary_property_type, median_eui FROM (
          SELECT primary_property_type, quantile_cont(site_eui, 0.5) AS median_eui FROM ({MODEL_YEARS_SQL})
          WHERE primary_property_type IS NOT NULL GROUP BY 1)""",
    "eui_box_stats": f"""SELECT * FROM ({_box_sql(f"SELECT * FROM ({MODEL_YEARS_SQL}) WHERE primary_property_type IS NOT NULL",
                                                  'site_eui', 'primary_property_type')})
        UNION ALL SELECT * FROM ({_box_sql(f"SELECT 'ALL' AS grp_all, * FROM ({MODEL_YEARS_SQL})", 'site_eui', 'grp_all')})""",
    "time_holdout": f"""SELECT property_id, year, CASE WHEN year IN {tuple(C.MODEL_YEARS)} THEN 'model'
        WHEN year = {C.VALIDATION_YEAR} THEN 'validation' ELSE 'unused' END AS role FROM ({CLEAN_PANEL_SQL})""",
    "missing_value_report": _missing_report_sql(),
    "property_year_coverage": f"""SELECT n_years, count(*) AS n_properties FROM (
        SELECT property_id, count(DISTINCT year)::INTEGER AS n_years FROM ({CLEAN_PANEL_SQL}) GROUP BY 1) GROUP BY 1""",
    "floor_area_edges": f"""SELECT quantile_cont(property_gfa, 0.25) AS q1, quantile_cont(property_gfa, 0.5) AS median,
        quantile_cont(property_gfa, 0.75) AS q3, count(*) AS n_rows FROM ({MODEL_YEARS_SQL}) WHERE property_gfa IS NOT NULL""",
    "suspect_submissions": f"""WITH src AS (SELECT * FROM ({CLEAN_PANEL_SQL}) WHERE primary_property_type IS NOT NULL),
        b AS ({_box_sql('SELECT * FROM src', 'site_eui', 'primary_property_type')})
        SELECT s.property_id, s.year, s.primary_property_type, s.site_eui,
          CASE WHEN s.site_eui < b.lower_whisker THEN 'low' ELSE 'high' END AS direction
        FROM src s JOIN b ON s.primary_property_type = b.grp
        WHERE s.site_eui < b.lower_whisker OR s.site_eui > b.upper_whisker""",
}
