"""Reference SQL for DuckDB, stating independently what each analysis returns.

The statements run over views named after the input tables (``incidents``,
``licenses``, ...).  They are written for clarity, not speed: spatial matches
are brute force (every point against every site or polygon edge), so they
check the grid-indexed Spark joins without sharing their logic.  The test
suite runs each statement and compares it with the Spark result.
"""

from __future__ import annotations

from afterhours import presets
from afterhours.functions.geometry import PA_SOUTH_FEET as _P


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _project(lon: str, lat: str) -> tuple[str, str]:
    phi = f"radians({lat})"
    t = (f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {_P.e!r} * sin({phi})) / (1 + {_P.e!r} * sin({phi})), "
         f"{_P.e / 2!r}))")
    rho = f"({_P.a_f!r} * pow({t}, {_P.n!r}))"
    theta = f"({_P.n!r} * (radians({lon}) - ({_P.lon0!r})))"
    return f"({_P.false_easting!r} + {rho} * sin({theta}))", f"({_P.rho0!r} - {rho} * cos({theta}))"


_X_FT, _Y_FT = _project("lng", "lat")
_LX_FT, _LY_FT = _project("geometry.x", "geometry.y")
_VIOLENT = _quoted(presets.VIOLENT_OFFENCES)
_FIREARM = _quoted(presets.FIREARM_OFFENCES)
_SERIOUS = _quoted(presets.SERIOUS_OFFENCES)
_NIGHT_TYPES = _quoted(presets.NIGHT_LICENSE_TYPES)
_DOTW = "['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek({d}) + 1]"

# Violent incidents, counted once, with calendar and day-part fields.
PREPARED_INCIDENTS_CTE = f"""
src AS (SELECT DISTINCT * FROM incidents),
base AS (
  SELECT objectid, dc_key,
         CASE WHEN text_general_code = 'Homicide - Criminal ' THEN 'Homicide - Criminal'
              ELSE text_general_code END AS text_general_code,
         CAST(try_strptime(dispatch_date, '%Y-%m-%d') AS DATE) AS dispatch_date,
         TRY_CAST(regexp_extract(dispatch_time, '^\\s*(\\d+)', 1) AS INTEGER) AS hour,
         point_x, point_y, lng, lat
  FROM src WHERE text_general_code IN ({_VIOLENT})
),
prep AS (
  SELECT objectid, dc_key, text_general_code, dispatch_date,
         CAST(year(dispatch_date) AS INTEGER) AS year, CAST(month(dispatch_date) AS INTEGER) AS month,
         CAST((dayofyear(dispatch_date) - 1) // 7 + 1 AS INTEGER) AS week,
         {_DOTW.format(d="dispatch_date")} AS dotw, hour,
         CASE WHEN hour > 17 OR hour < 7 THEN '{presets.NIGHT_LABEL}'
              WHEN hour BETWEEN 7 AND 17 THEN '{presets.DAY_LABEL}' END AS after_six,
         point_x, point_y, lng, lat
  FROM base
),
placed AS (
  SELECT *, CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN {_X_FT} END AS x_ft,
            CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN {_Y_FT} END AS y_ft
  FROM prep WHERE point_y > 1 AND point_x > -76 AND point_x < -73
),
night_lic AS (
  SELECT objectid, licensenum, licensetype, licensestatus, legalname, initialissuedate, expirationdate,
         CASE WHEN geometry.x IS NOT NULL AND geometry.y IS NOT NULL THEN {_LX_FT} END AS x_ft,
         CASE WHEN geometry.x IS NOT NULL AND geometry.y IS NOT NULL THEN {_LY_FT} END AS y_ft
  FROM licenses
  WHERE licensetype IN ({_NIGHT_TYPES}) OR contains(licensetype, '{presets.NIGHT_LICENSE_SUBSTRING}')
)"""

# Edges of every corridor ring in state-plane feet (each vertex to the next, wrapping).
_CX, _CY = _project("v.x", "v.y")
CORRIDOR_EDGES_CTE = f"""
c_parts AS (SELECT objectid, name, unnest(geometry.parts) AS part, generate_subscripts(geometry.parts, 1) AS pidx
            FROM corridors),
c_rings AS (SELECT objectid, name, pidx, unnest(part) AS ring, generate_subscripts(part, 1) AS ridx FROM c_parts),
c_verts AS (SELECT objectid, name, pidx, ridx, len(ring) AS nv, generate_subscripts(ring, 1) AS vidx,
                   unnest(ring) AS v FROM c_rings),
c_feet AS (SELECT objectid, name, pidx, ridx, nv, vidx, {_CX} AS x, {_CY} AS y FROM c_verts),
c_edges AS (
  SELECT a.objectid AS corridor_objectid, a.name, a.pidx, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by
  FROM c_feet a JOIN c_feet b
    ON a.objectid = b.objectid AND a.pidx = b.pidx AND a.ridx = b.ridx AND b.vidx = a.vidx % a.nv + 1
)"""


def _point_in_edges(points: str, edges: str, owner: str, px: str = "x_ft", py: str = "y_ft") -> str:
    """Pairs (point objectid, polygon id) where the point is inside (even-odd per part) or on an edge."""
    return f"""
SELECT objectid, {owner} FROM (
  SELECT p.objectid, e.{owner}, e.pidx,
         sum(CASE WHEN (e.ay > p.{py}) <> (e.by > p.{py})
                   AND p.{px} < (e.bx - e.ax) * (p.{py} - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.bx - e.ax) * (p.{py} - e.ay) - (p.{px} - e.ax) * (e.by - e.ay) = 0
                 AND p.{px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND p.{py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS touch
  FROM {points} p CROSS JOIN {edges} e
  WHERE p.{px} IS NOT NULL
  GROUP BY p.objectid, e.{owner}, e.pidx
) WHERE crossings % 2 = 1 OR touch
GROUP BY objectid, {owner}"""


_NIGHT_FIREARM_PLACED = f"""
nf AS (SELECT * FROM placed WHERE text_general_code IN ({_FIREARM}) AND (hour > 17 OR hour < 7)),
nf_in AS ({_point_in_edges('nf', 'c_edges', 'corridor_objectid')}),
nf_corr AS (SELECT nf.*, c.objectid AS corridor_objectid, c.name
            FROM nf JOIN nf_in USING (objectid) JOIN corridors c ON c.objectid = nf_in.corridor_objectid)"""

INCIDENT_PREPARE = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT objectid, dc_key, text_general_code, dispatch_date, year, month, week, dotw, hour, after_six,
       point_x, point_y, lng, lat FROM prep"""

INCIDENT_POINTS = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT objectid, text_general_code, dispatch_date, year, month, dotw, hour, after_six, lng, lat, x_ft, y_ft
FROM placed"""

NIGHT_LICENSES = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT * FROM night_lic"""

VIOLENT_BY_MONTH = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT year, month, after_six, count(*) AS n FROM prep GROUP BY ALL"""

FIREARM_BY_TYPE = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT text_general_code, CAST(date_trunc('month', dispatch_date) AS DATE) AS date, count(*) AS n
FROM prep WHERE text_general_code IN ({_FIREARM}) GROUP BY ALL"""

FIREARM_BY_DAY_PART = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT after_six, CAST(date_trunc('month', dispatch_date) AS DATE) AS date, count(*) AS n
FROM prep WHERE text_general_code IN ({_FIREARM}) GROUP BY ALL"""

FIREARM_BY_HOUR = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT hour, dotw, count(*) AS n FROM prep
WHERE text_general_code IN ({_FIREARM}) AND year > 2020 GROUP BY ALL"""

FIREARM_BY_HOUR_ALL_YEARS = f"""WITH {PREPARED_INCIDENTS_CTE}
SELECT hour, dotw, count(*) AS n FROM prep WHERE text_general_code IN ({_FIREARM}) GROUP BY ALL"""


def _proximity_sql(labels: str, extra: str, keys: str) -> str:
    return f"""WITH {PREPARED_INCIDENTS_CTE},
active AS (SELECT * FROM night_lic WHERE licensestatus = 'Active' AND x_ft IS NOT NULL),
rows AS (SELECT * FROM placed WHERE text_general_code IN ({labels}) {extra}),
flagged AS (
  SELECT r.*, CASE WHEN EXISTS (
      SELECT 1 FROM active a
      WHERE (r.x_ft - a.x_ft) * (r.x_ft - a.x_ft) + (r.y_ft - a.y_ft) * (r.y_ft - a.y_ft) <= 40000.0)
    THEN 'Within 200 ft' ELSE 'Over 200 ft Away' END AS proximity
  FROM rows r
)
SELECT {keys}, count(*) AS n FROM flagged GROUP BY ALL"""


SERIOUS_BY_PROXIMITY = _proximity_sql(_SERIOUS, "AND year > 2020", "proximity, dotw, hour")
FIREARM_BY_PROXIMITY = _proximity_sql(_FIREARM, "AND year > 2020", "proximity, dotw, hour")
PROXIMITY_BY_MONTH = _proximity_sql(
    _FIREARM, "AND (hour > 17 OR hour < 7)",
    "proximity, CAST(date_trunc('month', dispatch_date) AS DATE) AS date")

CORRIDOR_BY_MONTH = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE}, {_NIGHT_FIREARM_PLACED},
rows AS (
  SELECT 'Inside Corridor' AS in_corridor, dispatch_date FROM nf_corr
  UNION ALL
  SELECT 'Outside Corridor', dispatch_date FROM nf WHERE objectid NOT IN (SELECT objectid FROM nf_in)
)
SELECT in_corridor, CAST(date_trunc('month', dispatch_date) AS DATE) AS date, count(*) AS n
FROM rows GROUP BY ALL"""

CORRIDOR_YEAR_COUNTS = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE}, {_NIGHT_FIREARM_PLACED}
SELECT name, year, count(*) AS n FROM nf_corr GROUP BY ALL"""

NAMED_CORRIDORS_BY_YEAR = f"""SELECT * FROM ({CORRIDOR_YEAR_COUNTS}) WHERE contains(name, 'South')"""

CORRIDOR_RANKING = f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS position, name, year, n
FROM ({CORRIDOR_YEAR_COUNTS}) WHERE year = 2023"""

CORRIDOR_YEAR_MATRIX_COUNTS = f"""SELECT c.objectid, c.name,
  {", ".join(f"coalesce(sum(n) FILTER (WHERE year = {y}), 0) AS y{y}" for y in range(2017, 2025))},
  coalesce(sum(n) FILTER (WHERE year BETWEEN 2017 AND 2024), 0) AS total
FROM corridors c JOIN ({CORRIDOR_YEAR_COUNTS}) k ON k.name = c.name
WHERE k.year IS NOT NULL
GROUP BY c.objectid, c.name"""

_NEAR_VENUE_CTE = f"""
nf_pairs AS (
  SELECT f.objectid, l.objectid AS lic, f.corridor_objectid AS cor, f.name, l.legalname
  FROM {{source}} f JOIN night_lic l
    ON (f.x_ft - l.x_ft) * (f.x_ft - l.x_ft) + (f.y_ft - l.y_ft) * (f.y_ft - l.y_ft) <= 40000.0
   AND l.initialissuedate < CAST(f.dispatch_date AS TIMESTAMP) AND CAST(f.dispatch_date AS TIMESTAMP) < l.expirationdate
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY lic, cor) AS rk FROM nf_pairs)
  WHERE rk = 1 AND legalname IS NOT NULL
)"""

NEAR_VENUE_BY_CORRIDOR = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE}, {_NIGHT_FIREARM_PLACED},
{_NEAR_VENUE_CTE.format(source='nf_corr')}
SELECT c.name, nf.year, count(*) AS buffer_200ft FROM chosen c JOIN nf USING (objectid) GROUP BY ALL"""

NEAR_VENUE_VS_CITYWIDE = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE}, {_NIGHT_FIREARM_PLACED},
{_NEAR_VENUE_CTE.format(source='nf_corr')},
near AS (SELECT nf.year, count(*) AS near_license FROM chosen JOIN nf USING (objectid) GROUP BY ALL),
citywide AS (SELECT year, count(*) AS n FROM prep
             WHERE text_general_code IN ({_FIREARM}) AND (hour > 17 OR hour < 7) GROUP BY ALL)
SELECT near.year, near_license, n FROM near JOIN citywide ON near.year IS NOT DISTINCT FROM citywide.year"""

NEAR_VENUE_BY_HOUR = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE},
af AS (SELECT * FROM placed WHERE text_general_code IN ({_FIREARM})),
af_in AS ({_point_in_edges('af', 'c_edges', 'corridor_objectid')}),
af_corr AS (SELECT af.*, c.objectid AS corridor_objectid, c.name
            FROM af JOIN af_in USING (objectid) JOIN corridors c ON c.objectid = af_in.corridor_objectid),
{_NEAR_VENUE_CTE.format(source='af_corr')}
SELECT af.dotw, af.hour, count(*) AS n FROM chosen JOIN af USING (objectid) GROUP BY ALL"""

INCIDENT_LICENSE_PAIRS = f"""WITH {PREPARED_INCIDENTS_CTE},
lic AS (SELECT * FROM night_lic WHERE x_ft IS NOT NULL)
SELECT p.objectid, l.objectid AS license_objectid, l.legalname,
       sqrt((p.x_ft - l.x_ft) * (p.x_ft - l.x_ft) + (p.y_ft - l.y_ft) * (p.y_ft - l.y_ft)) AS distance_ft,
       CASE WHEN l.objectid IS NULL OR p.dispatch_date IS NULL
              OR l.initialissuedate IS NULL OR l.expirationdate IS NULL THEN NULL
            WHEN l.initialissuedate < CAST(p.dispatch_date AS TIMESTAMP)
             AND CAST(p.dispatch_date AS TIMESTAMP) < l.expirationdate THEN 'Active'
            WHEN NOT (l.initialissuedate < CAST(p.dispatch_date AS TIMESTAMP)
             AND CAST(p.dispatch_date AS TIMESTAMP) < l.expirationdate) THEN 'Inactive' END AS active_license
FROM placed p LEFT JOIN lic l
  ON (p.x_ft - l.x_ft) * (p.x_ft - l.x_ft) + (p.y_ft - l.y_ft) * (p.y_ft - l.y_ft) <= 40000.0"""

INCIDENT_CORRIDOR_PAIRS = f"""WITH {PREPARED_INCIDENTS_CTE}, {CORRIDOR_EDGES_CTE},
inside AS ({_point_in_edges('placed', 'c_edges', 'corridor_objectid')})
SELECT p.objectid, p.year, i.corridor_objectid, c.name
FROM placed p LEFT JOIN inside i USING (objectid) LEFT JOIN corridors c ON c.objectid = i.corridor_objectid"""

# ---------------------------------------------------------------------------
# Licences and zoning
# ---------------------------------------------------------------------------

_CLASS = (f"CASE WHEN long_code IN ({_quoted(presets.BY_RIGHT_CODES)}) THEN 'By-Right' "
          f"WHEN long_code IN ({_quoted(presets.SPECIAL_EXCEPTION_CODES)}) THEN 'Special Exception' "
          f"ELSE 'Not Permitted' END")

ZONE_CLASSIFY = f"""SELECT objectid, long_code, zoninggroup, {_CLASS} AS assembly_allowed FROM zones"""

ZONE_PARCEL_COUNTS = f"""SELECT {_CLASS} AS assembly_allowed, long_code, count(*) AS parcels FROM zones
WHERE long_code IN ({_quoted(presets.BY_RIGHT_CODES + presets.SPECIAL_EXCEPTION_CODES)}) GROUP BY ALL"""

ZONE_EDGES_CTE = """
z_parts AS (SELECT objectid, long_code, unnest(geometry.parts) AS part,
                   generate_subscripts(geometry.parts, 1) AS pidx FROM zones),
z_rings AS (SELECT objectid, long_code, pidx, unnest(part) AS ring, generate_subscripts(part, 1) AS ridx FROM z_parts),
z_rings_ok AS (SELECT * FROM z_rings WHERE len(list_distinct(ring)) >= 3),
z_parts_ok AS (SELECT objectid, pidx FROM z_rings_ok WHERE ridx = 1),
z_verts AS (SELECT r.objectid, r.pidx, r.ridx, len(ring) AS nv, generate_subscripts(ring, 1) AS vidx,
                   unnest(ring) AS v FROM z_rings_ok r JOIN z_parts_ok USING (objectid, pidx)),
z_edges AS (
  SELECT a.objectid AS zone_objectid, a.pidx, a.v.x AS ax, a.v.y AS ay, b.v.x AS bx, b.v.y AS by
  FROM z_verts a JOIN z_verts b
    ON a.objectid = b.objectid AND a.pidx = b.pidx AND a.ridx = b.ridx AND b.vidx = a.vidx % a.nv + 1
)"""

_SAOL_ZONES_CTE = f"""
saol AS (SELECT *, geometry.x AS px, geometry.y AS py FROM licenses
         WHERE licensetype = '{presets.ASSEMBLY_LICENSE}' AND licensestatus = 'Active'),
{ZONE_EDGES_CTE},
inside AS ({_point_in_edges('saol', 'z_edges', 'zone_objectid', 'px', 'py')}),
status AS (
  SELECT s.objectid, s.licensenum, s.council_district, i.zone_objectid, z.long_code,
         CASE WHEN i.zone_objectid IS NOT NULL THEN {_CLASS.replace('long_code', 'z.long_code')} END
           AS assembly_allowed,
         s.px AS lng, s.py AS lat
  FROM saol s LEFT JOIN inside i USING (objectid) LEFT JOIN zones z ON z.objectid = i.zone_objectid
)"""

LICENSE_ZONE_STATUS = f"""WITH {_SAOL_ZONES_CTE}
SELECT objectid, licensenum, zone_objectid, long_code, assembly_allowed, lng, lat FROM status"""

LICENSES_BY_DISTRICT = f"""WITH {_SAOL_ZONES_CTE}
SELECT assembly_allowed, council_district, count(*) AS n FROM status WHERE zone_objectid IS NOT NULL GROUP BY ALL"""

LICENSES_BY_ZONE_CODE = f"""WITH {_SAOL_ZONES_CTE},
k AS (SELECT assembly_allowed, long_code, count(*) AS n_licenses FROM status GROUP BY ALL)
SELECT *, round(100.0 * n_licenses / sum(n_licenses) OVER (), 2) AS pct FROM k"""

LICENSES_BY_ZONE_CLASS = f"""WITH {_SAOL_ZONES_CTE},
k AS (SELECT assembly_allowed, count(*) AS n_licenses FROM status GROUP BY ALL)
SELECT *, round(100.0 * n_licenses / sum(n_licenses) OVER (), 2) AS pct FROM k"""

def _openings_sql(licensetype: str) -> str:
    return f"""SELECT CAST(year(initialissuedate) AS INTEGER) AS year_opened, count(*) AS n FROM licenses
WHERE licensetype = '{licensetype}' GROUP BY ALL"""


def _closures_sql(licensetype: str) -> str:
    return f"""SELECT CAST(year(expirationdate) AS INTEGER) AS year_closed, count(*) AS n FROM licenses
WHERE licensetype = '{licensetype}' AND licensestatus <> 'Active' GROUP BY ALL"""


def _stock_sql(licensetype: str, first: int, last: int | None) -> str:
    upper = f" AND year <= {last}" if last is not None else ""
    return f"""WITH o AS ({_openings_sql(licensetype)}), c AS ({_closures_sql(licensetype)}),
flows AS (
  SELECT coalesce(c.year_closed, o.year_opened) AS year, coalesce(c.n, 0) AS inactivated, o.n AS activated
  FROM c FULL JOIN o ON c.year_closed IS NOT DISTINCT FROM o.year_opened
),
s AS (
  SELECT *, activated - inactivated AS yearly_net,
         CASE WHEN count(activated - inactivated) OVER w = count(*) OVER w
              THEN sum(activated - inactivated) OVER w END AS active_licenses
  FROM flows
  WINDOW w AS (ORDER BY year ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT '{licensetype}' AS licensetype, year, inactivated, activated, yearly_net,
       CAST(active_licenses AS BIGINT) AS active_licenses
FROM s WHERE year >= {first}{upper}"""


LICENSE_OPENINGS = _openings_sql(presets.ASSEMBLY_LICENSE)
RESTAURANT_OPENINGS = _openings_sql(presets.RESTAURANT_LICENSE)
LICENSE_CLOSURES = _closures_sql(presets.ASSEMBLY_LICENSE)



def _flows_sql(first: int, last: int) -> str:
    return f"""SELECT * FROM (
  SELECT year_opened AS year, 'Activated' AS action, n FROM ({LICENSE_OPENINGS})
  UNION ALL
  SELECT year_closed, 'Expired', n FROM ({LICENSE_CLOSURES})
) WHERE year BETWEEN {first} AND {last}"""


LICENSE_FLOWS = _flows_sql(2007, 2021)
LICENSE_STOCK = _stock_sql(presets.ASSEMBLY_LICENSE, 2010, 2022)
# The later report's ranges: closures before 2025, flows 2007-2024, stock 2010-2024.
LICENSE_CLOSURES_2024 = f"SELECT * FROM ({LICENSE_CLOSURES}) WHERE year_closed < 2025"
LICENSE_FLOWS_2024 = _flows_sql(2007, 2024)
LICENSE_STOCK_2024 = _stock_sql(presets.ASSEMBLY_LICENSE, 2010, 2024)
AMUSEMENT_STOCK = _stock_sql(presets.AMUSEMENT_LICENSE, 2008, None)
RESTAURANT_STOCK = _stock_sql(presets.RESTAURANT_LICENSE, 2008, None)

# ---------------------------------------------------------------------------
# Tax receipts
# ---------------------------------------------------------------------------


def _factor(year: str, factors: dict) -> str:
    cases = " ".join(f"WHEN {y} THEN CAST({f!r} AS DOUBLE)" for y, f in sorted(factors.items()))
    return f"(CASE {year} {cases} END)"


def _wage_prepared_sql(factors: dict) -> str:
    return f"""SELECT fiscal_year, fiscal_quarter, sector, date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       total * {_factor('year(d)', factors)} AS total
FROM (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM wage_tax
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, fiscal_quarter, sector
                             ORDER BY CAST(try_strptime(date, '%Y-%m-%d') AS DATE) DESC NULLS LAST, rowid) = 1
)"""


def _wage_series_sql(factors: dict) -> str:
    return f"""SELECT date, sector,
  round(CASE WHEN count(total) = count(*) THEN sum(total) END / 1e6, 2) AS millions
FROM ({_wage_prepared_sql(factors)}) WHERE sector IN ({_quoted(presets.HOSPITALITY_SECTORS)}) GROUP BY ALL"""


WAGE_PREPARED = _wage_prepared_sql(presets.WAGE_FACTORS_2023)
WAGE_SERIES = _wage_series_sql(presets.WAGE_FACTORS_2023)
WAGE_SERIES_2021_DOLLARS = _wage_series_sql(presets.WAGE_FACTORS_2021)

# Yearly hospitality wage-tax millions, one column per sector in name order.
WAGE_BY_YEAR = f"""SELECT year,
  {", ".join(f"max(m) FILTER (WHERE sector = '{s}') AS \"{s}\"" for s in sorted(presets.HOSPITALITY_SECTORS))}
FROM (
  SELECT year, sector, round(CASE WHEN count(total) = count(*) THEN sum(total) END / 1e6, 2) AS m
  FROM ({WAGE_PREPARED}) WHERE sector IN ({_quoted(presets.HOSPITALITY_SECTORS)}) GROUP BY ALL
) GROUP BY year"""

def _amusement_prepared_sql(factors: dict) -> str:
    return f"""SELECT rowid, date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       total * {_factor('year(d)', factors)} AS total
FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM tax_collections WHERE name = 'amusement')"""


def _amusement_millions_sql(key: str, factors: dict) -> str:
    return f"""SELECT {key}, round(CASE WHEN count(total) = count(*) THEN sum(total) END / 1e6, 2) AS millions
FROM ({_amusement_prepared_sql(factors)}) GROUP BY ALL"""


AMUSEMENT_PREPARED = _amusement_prepared_sql(presets.AMUSEMENT_FACTORS_2023)
AMUSEMENT_SERIES = _amusement_millions_sql("date", presets.AMUSEMENT_FACTORS_2023)
AMUSEMENT_BY_YEAR = _amusement_millions_sql("year", presets.AMUSEMENT_FACTORS_2023)
AMUSEMENT_SERIES_2021_DOLLARS = _amusement_millions_sql("date", presets.AMUSEMENT_FACTORS_2021)
AMUSEMENT_BY_YEAR_2021_DOLLARS = _amusement_millions_sql("year", presets.AMUSEMENT_FACTORS_2021)

_WIDE = ("arts_entertainment_recreation", "hotels", "restaurants")



def _long(table: str, columns, keep: str) -> str:
    return " UNION ALL ".join(f"SELECT {keep}, '{c}' AS sector, {c} AS value FROM {table}" for c in columns)


WIDE_TAX_SERIES = f"""SELECT date, sector, round(CASE WHEN count(value) = count(*) THEN sum(value) END / 1e6, 2) AS millions
FROM ({_long("wage_wide", _WIDE, "date")}) GROUP BY ALL"""

WIDE_TAX_BY_YEAR = f"""SELECT CAST(year(date) AS INTEGER) AS year,
  {", ".join(f"round(CASE WHEN count({c}) = count(*) THEN sum({c}) END / 1e6, 2) AS {c}" for c in _WIDE + ("total",))}
FROM wage_wide GROUP BY ALL"""

PERIOD_COMPARISON = f"""WITH p AS (
  SELECT *, CASE WHEN (year(date) = 2019 AND month(date) > 3) OR (year(date) = 2020 AND month(date) < 3) THEN 'before'
                 WHEN (year(date) = 2020 AND month(date) >= 3) OR year(date) = 2021 THEN 'after' END AS period
  FROM wage_wide
),
l AS (SELECT period, sector, value FROM ({_long("p", _WIDE + ("total",), "period")}) WHERE period IS NOT NULL),
s AS (
  SELECT sector,
    round(CASE WHEN count(value) FILTER (WHERE period = 'before') = count(*) FILTER (WHERE period = 'before')
               THEN sum(value) FILTER (WHERE period = 'before') END / 1e6, 2) AS before_m,
    round(CASE WHEN count(value) FILTER (WHERE period = 'after') = count(*) FILTER (WHERE period = 'after')
               THEN sum(value) FILTER (WHERE period = 'after') END / 1e6, 2) AS after_m
  FROM l GROUP BY sector
)
SELECT sector, before_m, after_m,
       CASE WHEN before_m <> 0 THEN round(100 * (after_m - before_m) / before_m, 2) END AS pct_change FROM s"""

# ---------------------------------------------------------------------------
# Grants
# ---------------------------------------------------------------------------

_CITY = "city = 'Philadelphia' AND state = 'PA'"

GRANT_POINTS = f"""SELECT x, account_venue AS category, lon, lat,
  coalesce(svog_grantee, 'NA') || '  | Grant $ ' ||
  coalesce(regexp_replace(CAST(CAST(svog_amount AS DECIMAL(38, 10)) AS VARCHAR), '\\.?0+$', ''), 'NA') AS label
FROM grants WHERE {_CITY} AND account_venue IN ({_quoted(presets.GRANT_CATEGORIES)})"""

GRANT_SUMMARY = f"""SELECT count(*) AS n,
  CASE WHEN count(svog_amount) = count(*) THEN sum(svog_amount) END AS total,
  CASE WHEN count(svog_amount) = count(*) THEN avg(svog_amount) END AS mean,
  CASE WHEN count(svog_amount) = count(*) THEN median(svog_amount) END AS median
FROM grants WHERE {_CITY}"""

GRANT_DIRECTORY = f"""SELECT svog_grantee AS grantee, account_venue AS category, city, state, svog_amount AS grant
FROM grants WHERE {_CITY}"""

# ---------------------------------------------------------------------------
# Bike trips
# ---------------------------------------------------------------------------

TRIPS_PARSED = """SELECT *, try_strptime(trim(start_time), '%m/%d/%Y %H:%M') AS start_ts FROM bike_trips"""

TRIPS_BY_WEEK = f"""SELECT CAST((dayofyear(start_ts) - 1) // 7 + 1 AS INTEGER) AS week, count(*) AS n
FROM ({TRIPS_PARSED}) GROUP BY ALL"""

_MONTH_LABEL = "strftime(start_ts, '%m-%Y')"
_DAY_TYPE = f"CASE WHEN {_DOTW.format(d='start_ts')} IN ('Fri', 'Sat', 'Sun') THEN 'Weekend' ELSE 'Weekday' END"

TRIPS_BY_HOUR = f"""WITH t AS (
  SELECT {_MONTH_LABEL} AS month, {_DAY_TYPE} AS day_type, CAST(hour(start_ts) AS INTEGER) AS hour
  FROM ({TRIPS_PARSED}) WHERE start_ts IS NOT NULL
),
g AS (SELECT DISTINCT month, day_type FROM t),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24))
SELECT g.month, g.day_type, h.hour, count(t.hour) AS n
FROM g CROSS JOIN h LEFT JOIN t ON t.month = g.month AND t.day_type = g.day_type AND t.hour = h.hour
GROUP BY ALL"""

NIGHT_TRIPS_BY_STATION = f"""SELECT start_station, start_lon, start_lat, {_MONTH_LABEL} AS month, count(*) AS n
FROM ({TRIPS_PARSED}) WHERE hour(start_ts) >= 21 OR hour(start_ts) < 4 GROUP BY ALL"""

# ---------------------------------------------------------------------------
# Landing jobs, layers and nested series
# ---------------------------------------------------------------------------

INCIDENT_INGEST = """SELECT DISTINCT *, CAST(year(dispatch_date_time) AS INTEGER) AS year FROM incidents
WHERE dispatch_date_time >= TIMESTAMP '2017-01-01' AND dispatch_date_time < TIMESTAMP '2024-06-01'"""

LICENSE_INGEST = f"""SELECT objectid, licensenum, licensetype, licensestatus, legalname, business_name, address,
       council_district, initialissuedate, expirationdate, geometry.x AS lng, geometry.y AS lat,
       CASE WHEN geometry.x IS NOT NULL AND geometry.y IS NOT NULL THEN {_LX_FT} END AS x_ft,
       CASE WHEN geometry.x IS NOT NULL AND geometry.y IS NOT NULL THEN {_LY_FT} END AS y_ft
FROM licenses"""

TRIP_PREPARE = f"""SELECT trip_id, start_ts, date_trunc('hour', start_ts) AS interval60,
       date_trunc('hour', start_ts) + to_minutes(CAST(minute(start_ts) // 15 * 15 AS BIGINT)) AS interval15,
       CAST((dayofyear(start_ts) - 1) // 7 + 1 AS INTEGER) AS week, {_DOTW.format(d="start_ts")} AS dotw,
       CAST(hour(start_ts) AS INTEGER) AS hour, CAST(month(start_ts) AS INTEGER) AS month,
       CAST(year(start_ts) AS INTEGER) AS year, start_station, start_lon, start_lat
FROM ({TRIPS_PARSED})"""

BY_RIGHT_SHARE_BY_YEAR = f"""WITH saol AS (
  SELECT *, geometry.x AS px, geometry.y AS py, CAST(year(initialissuedate) AS INTEGER) AS year_issued
  FROM licenses WHERE licensetype = '{presets.ASSEMBLY_LICENSE}'
),
{ZONE_EDGES_CTE},
inside AS ({_point_in_edges('saol', 'z_edges', 'zone_objectid', 'px', 'py')}),
by_right AS (
  SELECT s.year_issued, count(*) AS n_licenses
  FROM saol s JOIN inside i USING (objectid) JOIN zones z ON z.objectid = i.zone_objectid
  WHERE z.long_code IN ({_quoted(presets.BY_RIGHT_CODES)}) GROUP BY ALL
),
totals AS (SELECT year_issued, count(*) AS total_licenses FROM saol GROUP BY ALL)
SELECT b.year_issued, n_licenses, total_licenses, 100.0 * n_licenses / total_licenses AS pct
FROM by_right b JOIN totals t ON b.year_issued IS NOT DISTINCT FROM t.year_issued"""

LICENSE_DISTRICTS = f"""WITH saol AS (
  SELECT objectid, geometry.x AS px, geometry.y AS py FROM licenses
  WHERE licensetype = '{presets.ASSEMBLY_LICENSE}' AND licensestatus = 'Active' AND geometry IS NOT NULL
),
d_parts AS (SELECT district, unnest(geometry.parts) AS part, generate_subscripts(geometry.parts, 1) AS pidx
            FROM districts),
d_rings AS (SELECT district, pidx, unnest(part) AS ring, generate_subscripts(part, 1) AS ridx FROM d_parts),
d_verts AS (SELECT district, pidx, ridx, len(ring) AS nv, generate_subscripts(ring, 1) AS vidx, unnest(ring) AS v
            FROM d_rings),
d_edges AS (
  SELECT a.district, a.pidx, a.v.x AS ax, a.v.y AS ay, b.v.x AS bx, b.v.y AS by
  FROM d_verts a JOIN d_verts b
    ON a.district = b.district AND a.pidx = b.pidx AND a.ridx = b.ridx AND b.vidx = a.vidx % a.nv + 1
),
inside AS ({_point_in_edges('saol', 'd_edges', 'district', 'px', 'py')})
SELECT i.district, count(*) AS n FROM saol s LEFT JOIN inside i USING (objectid) GROUP BY ALL"""

LAYER_EXTENT = """WITH v AS (
  SELECT unnest(flatten(flatten(geometry.parts))) AS p FROM districts WHERE geometry IS NOT NULL
)
SELECT min(p.x) AS xmin, min(p.y) AS ymin, max(p.x) AS xmax, max(p.y) AS ymax FROM v"""

CORRIDOR_SERIES_NESTED = f"""SELECT name, list(struct_pack(year := year, n := n) ORDER BY year) AS series
FROM ({CORRIDOR_YEAR_COUNTS}) WHERE year IS NOT NULL AND n > 0 GROUP BY name"""

ZONE_ELIGIBLE_LAYER = f"""SELECT objectid,
  CASE WHEN long_code IN ({_quoted(presets.BY_RIGHT_CODES)}) THEN 'By-Right ' || long_code
       ELSE 'Spec Execpt ' || long_code END AS label,
  {_CLASS} AS assembly_allowed, geometry
FROM zones WHERE long_code IN ({_quoted(presets.BY_RIGHT_CODES + presets.SPECIAL_EXCEPTION_CODES)})"""

CORRIDOR_YEAR_LAYER = f"""SELECT c.objectid, c.name, k.year, k.n, c.geometry
FROM corridors c JOIN ({CORRIDOR_YEAR_COUNTS}) k ON k.name = c.name WHERE k.n > 0"""

CORRIDOR_YEAR_MATRIX = f"""SELECT m.*, c.geometry FROM ({CORRIDOR_YEAR_MATRIX_COUNTS}) m
JOIN corridors c ON c.objectid = m.objectid"""

GRANT_MAP_CENTRE = """SELECT avg(lon) AS lng, avg(lat) AS lat FROM grants WHERE city = 'Philadelphia' AND state = 'PA'"""
