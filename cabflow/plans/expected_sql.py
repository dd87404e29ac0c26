"""Expected-result SQL (DuckDB dialect) stating what the taxi jobs return.

Each constant is a complete query over the source tables registered as views
under their own names (``trip_records``, ``taxi_zones``, ...).  The test
suite runs them in DuckDB and compares with the Spark jobs.  They restate the
rules independently in plain SQL, so a disagreement points at a bug in one
of the two.  Trip keys are hashed with DuckDB's own text forms, so these
queries never output ``trip_id`` itself, only what depends on its equality.
"""

from __future__ import annotations


def _half_up(num: str, den: str, places: int) -> str:
    """num / den rounded half-up (away from zero) to ``places``, both whole numbers."""
    scaled = f"(CAST({num} AS HUGEINT) * {10 ** places})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({scaled}) * sign({d}) * "
            f"((2 * abs({scaled}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) / {10 ** places} END)")


def mean_sql(col: str, scale: int, places: int, precision: int = 12) -> str:
    f = 10 ** scale
    return (f"CAST({_half_up(f'round(sum({col}) * {f})', f'count({col}) * {f}', places)} "
            f"AS DECIMAL({precision},{places}))")


def pct_sql(part: str, whole: str, places: int = 2, precision: int = 5, scale: int = 0) -> str:
    f = 10 ** scale
    return (f"CAST({_half_up(f'round(({part}) * {f}) * 100', f'round(({whole}) * {f})', places)} "
            f"AS DECIMAL({precision},{places}))")


_RAW = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "request_source"]
_DOUBLES = {"trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"}


def _key_part(c: str) -> str:
    v = f"({c} + 0.0)" if c in _DOUBLES else c
    return f"coalesce(CAST({v} AS VARCHAR), '_null_')"


def _money(c: str, p: int = 12) -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},2))"


TRIP_KEY_SQL = "md5(concat_ws('|', " + ", ".join(_key_part(c) for c in _RAW) + "))"

# Standardized RAW rows (columns as the standardize job, hash text aside).
STANDARDIZED_CTE = f"""
std AS (
  SELECT
    {TRIP_KEY_SQL} AS trip_id,
    CAST(CASE WHEN vendorid IN (1, 2, 6, 7) THEN vendorid ELSE -1 END AS INTEGER) AS vendor_id,
    CAST(CASE WHEN ratecodeid IN (1, 2, 3, 4, 5, 6, 99) THEN ratecodeid ELSE 99 END AS INTEGER) AS rate_code_id,
    CAST(CASE WHEN payment_type BETWEEN 0 AND 6 THEN payment_type ELSE 5 END AS INTEGER) AS payment_type_id,
    CAST(CASE WHEN pulocationid BETWEEN 1 AND 265 THEN pulocationid ELSE 264 END AS INTEGER) AS pickup_location_id,
    CAST(CASE WHEN dolocationid BETWEEN 1 AND 265 THEN dolocationid ELSE 264 END AS INTEGER) AS dropoff_location_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(CASE WHEN passenger_count BETWEEN 1 AND 6 THEN passenger_count END AS INTEGER) AS passenger_count,
    {_money('trip_distance', 10)} AS trip_distance_miles,
    CASE upper(trim(store_and_fwd_flag)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_store_and_forward,
    nullif(upper(trim(request_source)), '') AS request_source,
    {_money('fare_amount')} AS fare_amount,
    {_money('extra')} AS extra_amount,
    {_money('mta_tax')} AS mta_tax_amount,
    {_money('tip_amount')} AS tip_amount,
    {_money('tolls_amount')} AS tolls_amount,
    {_money('improvement_surcharge')} AS improvement_surcharge_amount,
    coalesce({_money('congestion_surcharge')}, 0) AS congestion_surcharge_amount,
    coalesce({_money('airport_fee')}, 0) AS airport_fee_amount,
    coalesce({_money('cbd_congestion_fee')}, 0) AS cbd_congestion_fee_amount,
    {_money('total_amount')} AS total_amount,
    source_file,
    try_cast(nullif(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}'), '') || '-01' AS DATE) AS source_period,
    loaded_at,
    source_row_number
  FROM trip_records
)"""

AUDIT_CTE = STANDARDIZED_CTE + """,
judged AS (
  SELECT *,
    CASE
      WHEN year(pickup_datetime) * 12 + month(pickup_datetime) <> year(source_period) * 12 + month(source_period)
        THEN 'PICKUP_FUERA_DEL_PERIODO'
      WHEN dropoff_datetime <= pickup_datetime THEN 'DURACION_NO_POSITIVA'
      WHEN date_diff('second', pickup_datetime, dropoff_datetime) > 86400 THEN 'DURACION_MAYOR_24H'
      WHEN total_amount < 0 THEN 'TOTAL_NEGATIVO'
      WHEN total_amount > 1000 THEN 'TOTAL_ATIPICO'
      WHEN trip_distance_miles > 500 THEN 'DISTANCIA_ATIPICA'
    END AS rejection_reason
  FROM std
),
audit AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_row_number,
                                     source_file) AS INTEGER) AS duplicate_rank
  FROM judged
),
classified AS (
  SELECT *, CASE WHEN rejection_reason IS NOT NULL THEN rejection_reason
                 WHEN duplicate_rank > 1 THEN 'DUPLICADO_EXACTO' ELSE 'VALIDO' END AS quality_result
  FROM audit
),
silver AS (
  SELECT * EXCLUDE (rejection_reason, duplicate_rank, source_row_number)
  FROM audit WHERE rejection_reason IS NULL AND duplicate_rank = 1
)"""

STAR_CTE = AUDIT_CTE + """,
fact AS (
  SELECT trip_id AS trip_key,
    CAST(year(pickup_datetime) * 10000 + month(pickup_datetime) * 100 + day(pickup_datetime) AS INTEGER) AS pickup_date_key,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_time_key,
    CAST(year(dropoff_datetime) * 10000 + month(dropoff_datetime) * 100 + day(dropoff_datetime) AS INTEGER) AS dropoff_date_key,
    CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_time_key,
    * EXCLUDE (trip_id, source_file, loaded_at),
    CAST(round(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0, 2) AS DECIMAL(10,2)) AS trip_duration_minutes
  FROM silver
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    strftime(d, '%Y-%m') AS year_month, isodow(d) AS day_of_week,
    ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][isodow(d)] AS day_name,
    isodow(d) IN (6, 7) AS is_weekend
  FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
dim_time AS (
  SELECT CAST(h AS INTEGER) AS time_key, CAST(h AS INTEGER) AS hour_of_day,
    CASE WHEN h BETWEEN 0 AND 5 THEN 'Madrugada' WHEN h BETWEEN 6 AND 11 THEN 'Manana'
         WHEN h BETWEEN 12 AND 18 THEN 'Tarde' ELSE 'Noche' END AS day_part,
    h BETWEEN 16 AND 19 AS is_rush_hour_window
  FROM range(24) t(h)
),
dim_zone AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone_name,
    coalesce(Zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport'), false) AS is_airport
  FROM taxi_zones
),
dim_vendor AS (
  SELECT CAST(vendor_id AS INTEGER) AS vendor_id, vendor_name FROM vendor_codes
  UNION ALL SELECT -1, 'Desconocido (codigo no documentado)'
),
dim_rate_code AS (
  SELECT CAST(rate_code_id AS INTEGER) AS rate_code_id, rate_code_description,
    rate_code_id IN (2, 3) AS is_airport_rate FROM rate_codes
),
dim_payment_type AS (
  SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_description,
    payment_type_id IN (0, 1, 2) AS is_paid_trip FROM payment_codes
)"""

QUALITY_SUMMARY_SQL = "WITH " + AUDIT_CTE + """
SELECT source_period, quality_result, count(*) AS row_count FROM classified GROUP BY ALL"""

QUALITY_TOTALS_SQL = "WITH " + AUDIT_CTE + f"""
SELECT quality_result, count(*) AS row_count,
  {pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM classified GROUP BY quality_result"""

REVENUE_BY_MONTH_PAYMENT_SQL = "WITH " + STAR_CTE + """
SELECT d.year_month, p.payment_type_description, count(*) AS trips,
  CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id
GROUP BY ALL"""

MONTHLY_TRIP_KPIS_SQL = "WITH " + STAR_CTE + f"""
SELECT d.year_month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
  {mean_sql('trip_distance_miles', 2, 2)} AS avg_miles,
  {mean_sql('trip_duration_minutes', 2, 2)} AS avg_minutes,
  {mean_sql('passenger_count', 0, 2)} AS avg_passengers,
  count(*) FILTER (WHERE payment_type_id = 0) AS flex_trips
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL"""


def _top_zones(by: list[str], k: int) -> str:
    cols = ", ".join(by)
    return "WITH " + STAR_CTE + f"""
SELECT {cols}, count(*) AS trips, {mean_sql('trip_distance_miles', 2, 2)} AS avg_miles,
  {mean_sql('trip_duration_minutes', 2, 1, 12)} AS avg_minutes
FROM fact f JOIN dim_zone z ON f.pickup_location_id = z.location_id
GROUP BY {cols} ORDER BY trips DESC, {cols} LIMIT {k}"""


TOP_PICKUP_ZONES_SQL = _top_zones(["borough", "zone_name"], 10)
TOP_PICKUP_ZONE_NAMES_SQL = _top_zones(["zone_name"], 5)


def _day_part(measure: str, out: str) -> str:
    return "WITH " + STAR_CTE + f"""
SELECT t.day_part, d.is_weekend, count(*) AS trips, {mean_sql(measure, 2, 2)} AS {out}
FROM fact f JOIN dim_time t ON f.pickup_time_key = t.time_key
JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL"""


TIP_BY_DAY_PART_SQL = _day_part("tip_amount", "avg_tip")
TICKET_BY_DAY_PART_SQL = _day_part("total_amount", "avg_ticket")

_MONTHLY = """
monthly AS (
  SELECT d.year_month, p.payment_type_description, count(*) AS trips
  FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
  JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id GROUP BY ALL
)"""

PAYMENT_GROWTH_SQL = "WITH " + STAR_CTE + "," + _MONTHLY + f""",
g AS (
  SELECT payment_type_description,
    CAST(sum(CASE WHEN year_month = '2025-01' THEN trips ELSE 0 END) AS BIGINT) AS base_trips,
    CAST(sum(CASE WHEN year_month = '2026-07' THEN trips ELSE 0 END) AS BIGINT) AS current_trips
  FROM monthly WHERE year_month IN ('2025-01', '2026-07') GROUP BY ALL
)
SELECT *, CAST({_half_up('(current_trips - base_trips) * 100', 'base_trips', 2)} AS DECIMAL(12,2)) AS growth_pct
FROM g"""

MONTH_OVER_MONTH_BY_PAYMENT_SQL = "WITH " + STAR_CTE + "," + _MONTHLY + f"""
SELECT m.year_month, m.payment_type_description, m.trips, p.trips AS prev_trips,
  CAST({_half_up('(m.trips - p.trips) * 100', 'p.trips', 2)} AS DECIMAL(12,2)) AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.payment_type_description IS NOT DISTINCT FROM m.payment_type_description
 AND strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.year_month"""

SURCHARGE_TOTALS_BY_MONTH_SQL = "WITH " + STAR_CTE + """
SELECT d.year_month, count(*) AS trips,
  CAST(sum(congestion_surcharge_amount) AS DECIMAL(22,2)) AS congestion_total,
  CAST(sum(airport_fee_amount) AS DECIMAL(22,2)) AS airport_fee_total,
  CAST(sum(cbd_congestion_fee_amount) AS DECIMAL(22,2)) AS cbd_fee_total,
  CAST(sum(tolls_amount) AS DECIMAL(22,2)) AS tolls_total
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL"""

FLEX_FARE_SHARE_BY_MONTH_SQL = "WITH " + STAR_CTE + f"""
SELECT d.year_month, count(*) AS trips, count(*) FILTER (WHERE payment_type_id = 0) AS flex_trips,
  {pct_sql('count(*) FILTER (WHERE payment_type_id = 0)', 'count(*)')} AS flex_share_pct,
  CAST(coalesce(sum(total_amount) FILTER (WHERE payment_type_id = 0), 0) AS DECIMAL(22,2)) AS flex_revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL"""

BOROUGH_FLOWS_SQL = "WITH " + STAR_CTE + f"""
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {mean_sql('trip_distance_miles', 2, 2)} AS avg_miles
FROM fact f JOIN dim_zone pz ON f.pickup_location_id = pz.location_id
JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id GROUP BY ALL"""

AIRPORT_TRIPS_BY_MONTH_SQL = "WITH " + STAR_CTE + f"""
, a AS (
  SELECT d.year_month, (pz.is_airport OR dz.is_airport) AS airport, f.total_amount
  FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
  JOIN dim_zone pz ON f.pickup_location_id = pz.location_id
  JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id
)
SELECT year_month, count(*) AS trips, count(*) FILTER (WHERE airport) AS airport_trips,
  {pct_sql('count(*) FILTER (WHERE airport)', 'count(*)')} AS airport_share_pct,
  {mean_sql('CASE WHEN airport THEN total_amount END', 2, 2)} AS airport_avg_total
FROM a GROUP BY ALL"""

DEMAND_BY_WEEKDAY_HOUR_SQL = "WITH " + STAR_CTE + f"""
SELECT d.day_of_week, d.day_name, t.hour_of_day, count(*) AS trips,
  {mean_sql('trip_duration_minutes', 2, 2)} AS avg_minutes
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_time t ON f.pickup_time_key = t.time_key GROUP BY ALL"""

RUSH_HOUR_SHARE_BY_VENDOR_SQL = "WITH " + STAR_CTE + f"""
SELECT v.vendor_id, v.vendor_name, count(*) AS trips,
  count(*) FILTER (WHERE t.is_rush_hour_window) AS rush_trips,
  {pct_sql('count(*) FILTER (WHERE t.is_rush_hour_window)', 'count(*)')} AS rush_share_pct
FROM fact f JOIN dim_vendor v ON f.vendor_id = v.vendor_id
JOIN dim_time t ON f.pickup_time_key = t.time_key GROUP BY ALL"""

RATE_CODE_MIX_BY_MONTH_SQL = "WITH " + STAR_CTE + """
SELECT d.year_month, r.rate_code_id, r.rate_code_description, r.is_airport_rate, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_rate_code r ON f.rate_code_id = r.rate_code_id GROUP BY ALL"""

TIP_RATE_BY_BOROUGH_PAYMENT_SQL = "WITH " + STAR_CTE + f"""
SELECT z.borough, p.payment_type_description, count(*) AS trips,
  CAST(sum(tip_amount) AS DECIMAL(22,2)) AS tip_total, CAST(sum(fare_amount) AS DECIMAL(22,2)) AS fare_total,
  {pct_sql('sum(tip_amount)', 'sum(fare_amount)', 2, 12, 2)} AS tip_rate_pct
FROM fact f JOIN dim_zone z ON f.pickup_location_id = z.location_id
JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id
WHERE p.is_paid_trip AND f.fare_amount > 0 GROUP BY ALL"""

OVERNIGHT_TRIPS_BY_MONTH_SQL = "WITH " + STAR_CTE + """
SELECT pd.year_month, count(*) AS trips,
  count(*) FILTER (WHERE dd.full_date > pd.full_date) AS overnight_trips,
  count(*) FILTER (WHERE dd.full_date > pd.full_date AND dd.year_month <> pd.year_month) AS month_end_crossings
FROM fact f JOIN dim_date pd ON f.pickup_date_key = pd.date_key
JOIN dim_date dd ON f.dropoff_date_key = dd.date_key GROUP BY ALL"""

SPEED_BY_ZONE_HOUR_SQL = "WITH " + STAR_CTE + """
SELECT f.pickup_location_id, f.pickup_time_key, z.zone_name, count(*) AS trips,
  60.0 * CAST(sum(trip_distance_miles) AS DOUBLE) / CAST(sum(trip_duration_minutes) AS DOUBLE) AS mph
FROM fact f JOIN dim_zone z ON f.pickup_location_id = z.location_id
WHERE trip_distance_miles > 0 AND trip_duration_minutes > 0 GROUP BY ALL"""

TOP_REVENUE_ZONES_PER_BOROUGH_SQL = "WITH " + STAR_CTE + """
, per_zone AS (
  SELECT z.borough, z.location_id, z.zone_name, count(*) AS trips,
    CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fact f JOIN dim_zone z ON f.pickup_location_id = z.location_id GROUP BY ALL
  HAVING sum(total_amount) IS NOT NULL
)
SELECT borough, rank, location_id, zone_name, trips, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY revenue DESC, location_id) AS INTEGER) AS rank
  FROM per_zone) WHERE rank <= 3"""

REQUEST_SOURCE_MIX_SQL = "WITH " + STAR_CTE + f"""
SELECT d.year_month, f.request_source, count(*) AS trips, {mean_sql('total_amount', 2, 2)} AS avg_total
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
WHERE d.year_month >= '2026-06' GROUP BY ALL"""

STAR_JOIN_TRIPS_COUNT_SQL = "WITH " + STAR_CTE + """
SELECT count(*) AS n FROM fact f
JOIN dim_date pd ON f.pickup_date_key = pd.date_key JOIN dim_date dd ON f.dropoff_date_key = dd.date_key
JOIN dim_time pt ON f.pickup_time_key = pt.time_key JOIN dim_time dt ON f.dropoff_time_key = dt.time_key
JOIN dim_zone pz ON f.pickup_location_id = pz.location_id JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id
JOIN dim_vendor v ON f.vendor_id = v.vendor_id JOIN dim_rate_code r ON f.rate_code_id = r.rate_code_id
JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id"""

# Profiles -----------------------------------------------------------------------------------

LOAD_SUMMARY_SQL = """
SELECT nullif(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}'), '') AS period, source_file,
  count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM trip_records GROUP BY source_file"""

NULL_PROFILE_SQL = "SELECT column_name, total_rows, null_count FROM (SELECT count(*) AS total_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _RAW) + " FROM trip_records) UNPIVOT (null_count FOR " \
    "column_name IN (" + ", ".join(_RAW) + "))"

NULL_PROFILE_BY_PAYMENT_SQL = """
SELECT payment_type, count(*) AS trips,
  count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
  count(*) FILTER (WHERE ratecodeid IS NULL) AS null_ratecodeid,
  count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_store_and_fwd_flag,
  count(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_congestion_surcharge,
  count(*) FILTER (WHERE airport_fee IS NULL) AS null_airport_fee
FROM trip_records GROUP BY payment_type"""

_MINUTES = "date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"

TAIL_PROFILE_EXACT_SQL = f"""
SELECT quantile_cont(trip_distance, 0.99) AS p99_distance, max(trip_distance) AS max_distance,
  quantile_cont(total_amount, 0.999) AS p999_total, max(total_amount) AS max_total,
  quantile_cont({_MINUTES}, 0.99) AS p99_duration_minutes
FROM trip_records"""

_OTHER_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]

CONDITION_PROFILE_SQL = "SELECT condition_name, row_count FROM (SELECT " + ", ".join([
    "count(*) FILTER (WHERE passenger_count = 0) AS passengers_zero",
    "count(*) FILTER (WHERE passenger_count > 6) AS passengers_over_6",
    "count(*) FILTER (WHERE vendorid NOT IN (1, 2, 6, 7)) AS vendor_unknown",
    "count(*) FILTER (WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)) AS rate_unknown",
    "count(*) FILTER (WHERE payment_type NOT BETWEEN 0 AND 6) AS payment_unknown",
    "count(*) FILTER (WHERE pulocationid NOT BETWEEN 1 AND 265) AS pickup_zone_unknown",
    "count(*) FILTER (WHERE dolocationid NOT BETWEEN 1 AND 265) AS dropoff_zone_unknown",
    "count(*) FILTER (WHERE trip_distance = 0) AS zero_distance",
    "count(*) FILTER (WHERE fare_amount < 0 AND total_amount >= 0) AS negative_fare_nonneg_total",
    "count(*) FILTER (WHERE " + _money("total_amount", 14) + " <> " + " + ".join(
        f"coalesce({_money(c, 14)}, 0)" for c in _OTHER_AMOUNTS) + ") AS total_mismatch",
]) + " FROM trip_records) UNPIVOT (row_count FOR condition_name IN (passengers_zero, passengers_over_6, " \
    "vendor_unknown, rate_unknown, payment_unknown, pickup_zone_unknown, dropoff_zone_unknown, zero_distance, " \
    "negative_fare_nonneg_total, total_mismatch))"

KEY_CARDINALITY_SQL = "WITH " + STANDARDIZED_CTE + """
SELECT 'source_file' AS key_name, count(*) AS row_count, count(DISTINCT source_file) AS distinct_count FROM std
UNION ALL SELECT 'trip_id', count(*), count(DISTINCT trip_id) FROM std"""

_MIRRORS = """
neg AS (SELECT * FROM std WHERE total_amount < 0),
mir AS (SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
          -total_amount AS m FROM std WHERE total_amount > 0),
flagged AS (
  SELECT n.*, EXISTS (SELECT 1 FROM mir WHERE mir.vendor_id = n.vendor_id AND mir.pickup_datetime = n.pickup_datetime
     AND mir.dropoff_datetime = n.dropoff_datetime AND mir.pickup_location_id = n.pickup_location_id
     AND mir.dropoff_location_id = n.dropoff_location_id AND mir.m = n.total_amount) AS has_mirror
  FROM neg n)"""

MATCH_REVERSALS_SQL = "WITH " + STANDARDIZED_CTE + "," + _MIRRORS + """
SELECT source_file, source_row_number, total_amount, has_mirror FROM flagged"""

REVERSAL_SUMMARY_BY_MONTH_SQL = "WITH " + STANDARDIZED_CTE + "," + _MIRRORS + """
SELECT source_period, count(*) AS negative_rows, count(*) FILTER (WHERE has_mirror) AS mirrored_rows,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS negative_total,
  CAST(coalesce(sum(total_amount) FILTER (WHERE has_mirror), 0) AS DECIMAL(22,2)) AS mirrored_total
FROM flagged GROUP BY source_period"""

REJECTION_RATE_BY_FILE_VENDOR_SQL = "WITH " + AUDIT_CTE + f"""
, agg AS (
  SELECT source_file, vendor_id, count(*) AS total_rows,
    count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS rejected_rows,
    count(*) FILTER (WHERE rejection_reason IS NULL AND duplicate_rank > 1) AS duplicate_rows
  FROM audit GROUP BY ALL)
SELECT *, total_rows - rejected_rows - duplicate_rows AS valid_rows,
  {pct_sql('total_rows - rejected_rows - duplicate_rows', 'total_rows')} AS valid_share_pct
FROM agg"""

LATE_RECORD_PROFILE_SQL = "WITH " + AUDIT_CTE + """
SELECT source_file, count(*) AS out_of_period,
  count(*) FILTER (WHERE year(pickup_datetime) * 12 + month(pickup_datetime)
                       = year(source_period) * 12 + month(source_period) - 1) AS previous_month,
  count(*) FILTER (WHERE NOT coalesce(year(pickup_datetime) * 12 + month(pickup_datetime)
                       = year(source_period) * 12 + month(source_period) - 1, false)) AS other_months,
  min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM audit WHERE rejection_reason = 'PICKUP_FUERA_DEL_PERIODO' GROUP BY source_file"""

DUPLICATE_RATE_BY_FILE_SQL = "WITH " + AUDIT_CTE + """
, files AS (SELECT trip_id, count(DISTINCT source_file) AS nf FROM audit GROUP BY trip_id)
SELECT source_file, count(*) AS total_rows, count(DISTINCT a.trip_id) AS distinct_trip_ids,
  count(*) - count(DISTINCT a.trip_id) AS repeats_within_file,
  count(*) FILTER (WHERE nf > 1) AS shared_with_other_files,
  count(*) FILTER (WHERE duplicate_rank > 1) AS ranked_down
FROM audit a JOIN files f ON a.trip_id = f.trip_id GROUP BY source_file"""

CROSS_FILE_DUPLICATES_SQL = "WITH " + AUDIT_CTE + """
, files AS (SELECT trip_id FROM classified GROUP BY trip_id HAVING count(DISTINCT source_file) > 1)
SELECT source_file, source_row_number, source_period, pickup_datetime, duplicate_rank, quality_result
FROM classified WHERE trip_id IN (SELECT trip_id FROM files)"""

# Checks -------------------------------------------------------------------------------------

_SILVER_REQUIRED = ["trip_id", "vendor_id", "rate_code_id", "payment_type_id", "pickup_location_id",
                    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "trip_distance_miles",
                    "total_amount", "source_period"]

CHECK_SILVER_NOT_NULL_SQL = "WITH " + AUDIT_CTE + ", counts AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _SILVER_REQUIRED) + """ FROM silver)
SELECT column_name, null_count, null_count = 0 AS passed FROM counts UNPIVOT (null_count FOR column_name IN (""" + \
    ", ".join(_SILVER_REQUIRED) + "))"


def _dups(name: str, table: str, col: str) -> str:
    return (f"SELECT '{name}' AS check_name, (SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)) AS duplicated_values")


CHECK_UNIQUE_KEYS_SQL = "WITH " + STAR_CTE + ", u AS (" + " UNION ALL ".join([
    _dups("taxi_zones.LocationID", "taxi_zones", "LocationID"),
    _dups("vendor_codes.vendor_id", "vendor_codes", "vendor_id"),
    _dups("rate_codes.rate_code_id", "rate_codes", "rate_code_id"),
    _dups("payment_codes.payment_type_id", "payment_codes", "payment_type_id"),
    _dups("silver_trips.trip_id", "silver", "trip_id"),
    _dups("fct_trips.trip_key", "fact", "trip_key"),
    _dups("dim_date.date_key", "dim_date", "date_key"),
    _dups("dim_date.full_date", "dim_date", "full_date"),
    _dups("dim_time.time_key", "dim_time", "time_key"),
    _dups("dim_zone.location_id", "dim_zone", "location_id"),
    _dups("dim_vendor.vendor_id", "dim_vendor", "vendor_id"),
    _dups("dim_rate_code.rate_code_id", "dim_rate_code", "rate_code_id"),
    _dups("dim_payment_type.payment_type_id", "dim_payment_type", "payment_type_id"),
]) + ") SELECT check_name, duplicated_values, duplicated_values = 0 AS passed FROM u"

CHECK_ACCEPTED_VALUES_SQL = "WITH " + STAR_CTE + """, v AS (
  SELECT 'silver.vendor_id' AS check_name, count(*) FILTER (WHERE vendor_id NOT IN (-1, 1, 2, 6, 7)) AS violations FROM silver
  UNION ALL SELECT 'silver.passenger_count', count(*) FILTER (WHERE passenger_count NOT BETWEEN 1 AND 6) FROM silver
  UNION ALL SELECT 'silver.rate_code_id', count(*) FILTER (WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)) FROM silver
  UNION ALL SELECT 'silver.payment_type_id', count(*) FILTER (WHERE payment_type_id NOT BETWEEN 0 AND 6) FROM silver
  UNION ALL SELECT 'audit.rejection_reason', count(*) FILTER (WHERE rejection_reason NOT IN ('PICKUP_FUERA_DEL_PERIODO',
    'DURACION_NO_POSITIVA', 'DURACION_MAYOR_24H', 'TOTAL_NEGATIVO', 'TOTAL_ATIPICO', 'DISTANCIA_ATIPICA')) FROM audit
  UNION ALL SELECT 'dim_time.day_part', count(*) FILTER (WHERE day_part NOT IN ('Madrugada', 'Manana', 'Tarde', 'Noche'))
    FROM dim_time)
SELECT check_name, violations, violations = 0 AS passed FROM v"""


def _orphans(col: str, dim: str, key: str) -> str:
    return (f"SELECT '{col}' AS fact_column, count(*) FILTER (WHERE f.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})) AS orphans FROM fact f")


CHECK_FACT_RELATIONSHIPS_SQL = "WITH " + STAR_CTE + ", o AS (" + " UNION ALL ".join([
    _orphans("pickup_date_key", "dim_date", "date_key"), _orphans("dropoff_date_key", "dim_date", "date_key"),
    _orphans("pickup_time_key", "dim_time", "time_key"), _orphans("dropoff_time_key", "dim_time", "time_key"),
    _orphans("pickup_location_id", "dim_zone", "location_id"),
    _orphans("dropoff_location_id", "dim_zone", "location_id"),
    _orphans("vendor_id", "dim_vendor", "vendor_id"), _orphans("rate_code_id", "dim_rate_code", "rate_code_id"),
    _orphans("payment_type_id", "dim_payment_type", "payment_type_id"),
]) + ") SELECT fact_column, orphans, orphans = 0 AS passed FROM o"

CHECK_FACT_BUSINESS_RULES_SQL = "WITH " + STAR_CTE + """, r AS (
  SELECT 'duration' AS rule_name, count(*) FILTER (WHERE trip_duration_minutes <= 0 OR trip_duration_minutes > 1440) AS violations FROM fact
  UNION ALL SELECT 'total', count(*) FILTER (WHERE total_amount < 0 OR total_amount > 1000) FROM fact
  UNION ALL SELECT 'distance', count(*) FILTER (WHERE trip_distance_miles > 500) FROM fact
  UNION ALL SELECT 'passengers', count(*) FILTER (WHERE passenger_count IS NOT NULL AND passenger_count NOT BETWEEN 1 AND 6) FROM fact)
SELECT rule_name, violations, violations = 0 AS passed FROM r"""

RECONCILE_CLASSIFICATION_SQL = "WITH " + AUDIT_CTE + """
SELECT (SELECT count(*) FROM trip_records) AS bronze_rows, (SELECT count(*) FROM classified) AS summary_rows,
  (SELECT count(*) FROM classified WHERE quality_result = 'VALIDO') AS valid_rows,
  (SELECT count(*) FROM silver) AS silver_rows,
  (SELECT count(*) FROM trip_records) = (SELECT count(*) FROM classified)
  AND (SELECT count(*) FROM classified WHERE quality_result = 'VALIDO') = (SELECT count(*) FROM silver) AS passed"""

RECONCILE_FACT_SILVER_SQL = "WITH " + STAR_CTE + """
SELECT (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT count(*) FROM silver) = (SELECT count(*) FROM fact) AS passed"""

TABLE_COUNTS_SQL = "WITH " + STAR_CTE + """
SELECT 'raw' AS table_name, count(*) AS row_count FROM trip_records
UNION ALL SELECT 'bronze', count(*) FROM trip_records
UNION ALL SELECT 'zones', count(*) FROM taxi_zones UNION ALL SELECT 'vendors', count(*) FROM vendor_codes
UNION ALL SELECT 'rate_codes', count(*) FROM rate_codes UNION ALL SELECT 'payment_types', count(*) FROM payment_codes
UNION ALL SELECT 'silver_audit', count(*) FROM audit UNION ALL SELECT 'silver_trips', count(*) FROM silver
UNION ALL SELECT 'quality_summary', (SELECT count(*) FROM (SELECT DISTINCT source_period, quality_result FROM classified))
UNION ALL SELECT 'fct_trips', count(*) FROM fact UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', count(*) FROM dim_time UNION ALL SELECT 'dim_zone', count(*) FROM dim_zone
UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor UNION ALL SELECT 'dim_rate_code', count(*) FROM dim_rate_code
UNION ALL SELECT 'dim_payment_type', count(*) FROM dim_payment_type"""

# Reloads and landing ------------------------------------------------------------------------

_RAW_TABLE = ", ".join(_RAW + ["source_file", "source_row_number", "loaded_at"])

APPLY_FILE_RELOADS_SQL = f"""
SELECT {_RAW_TABLE} FROM trip_records WHERE source_file NOT IN (SELECT source_file FROM trip_reloads)
UNION ALL SELECT {_RAW_TABLE} FROM trip_reloads"""

RECONCILE_RAW_BRONZE_SQL = f"""
WITH r AS (SELECT source_file, count(*) AS raw_rows FROM ({APPLY_FILE_RELOADS_SQL}) GROUP BY source_file),
b AS (SELECT source_file, count(*) AS bronze_rows FROM trip_records GROUP BY source_file)
SELECT coalesce(r.source_file, b.source_file) AS source_file, raw_rows, bronze_rows
FROM r FULL OUTER JOIN b ON r.source_file = b.source_file WHERE raw_rows IS DISTINCT FROM bronze_rows"""

_RAW_COLS = ", ".join(_RAW)

RELOAD_CHANGE_REPORT_SQL = f"""
WITH o AS (SELECT source_file, {_RAW_COLS}, count(*) AS n FROM trip_records
           WHERE source_file IN (SELECT source_file FROM trip_reloads) GROUP BY ALL),
nw AS (SELECT source_file, {_RAW_COLS}, count(*) AS n FROM trip_reloads GROUP BY ALL),
kept AS (SELECT nw.source_file, least(o.n, nw.n) AS k FROM nw JOIN o ON nw.source_file = o.source_file AND """ + \
    " AND ".join(f"nw.{c} IS NOT DISTINCT FROM o.{c}" for c in _RAW) + """),
files AS (SELECT DISTINCT source_file FROM trip_reloads),
per_file AS (
  SELECT f.source_file,
    coalesce((SELECT sum(n) FROM o WHERE o.source_file = f.source_file), 0) AS old_rows,
    (SELECT sum(n) FROM nw WHERE nw.source_file = f.source_file) AS new_rows,
    coalesce((SELECT sum(k) FROM kept WHERE kept.source_file = f.source_file), 0) AS kept_rows
  FROM files f)
SELECT *, old_rows - kept_rows AS removed_rows, new_rows - kept_rows AS added_rows FROM per_file"""

DISCOVER_LANDING_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_path, file_name, size_bytes, modified_at FROM landing_files
  WHERE file_path = 'landing/trips/yellow/' || file_name
    AND regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\\.parquet'))
SELECT file_name, substr(file_name, 17, 7) AS period, count(DISTINCT modified_at) AS versions,
  max(modified_at) AS latest_modified_at, arg_max(size_bytes, modified_at) AS latest_size_bytes
FROM f GROUP BY file_name"""

PLAN_MONTHLY_LOADS_SQL = """
SELECT request_id, run_id, requested_period,
  CASE WHEN requested_period IS NULL OR NOT regexp_full_match(requested_period, '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN 'invalid'
       WHEN NOT force_reload AND EXISTS (SELECT 1 FROM trip_records t
              WHERE t.source_file = 'yellow_tripdata_' || requested_period || '.parquet') THEN 'skip'
       WHEN NOT EXISTS (SELECT 1 FROM landing_files l
              WHERE l.file_name = 'yellow_tripdata_' || requested_period || '.parquet') THEN 'unpublished'
       ELSE 'load' END AS action
FROM load_requests"""

_WRITTEN_POSITION = "row_number() OVER (PARTITION BY source_file ORDER BY source_row_number)"

RESUME_INGEST_AFTER_STOP_SQL = f"""
SELECT {_RAW_COLS}, source_file, {_WRITTEN_POSITION} AS source_row_number FROM trip_records"""

STREAM_INGEST_NEW_FILES_SQL = RESUME_INGEST_AFTER_STOP_SQL + f"""
UNION ALL SELECT {_RAW_COLS}, source_file, {_WRITTEN_POSITION} AS source_row_number FROM trip_reloads
WHERE source_file = 'yellow_tripdata_2026-08.parquet'"""

LOAD_LOOKUP_SEEDS_SQL = """
SELECT 'zones' AS seed, CAST(LocationID AS INTEGER) AS code, Zone AS label FROM taxi_zones
UNION ALL SELECT 'vendors', vendor_id, vendor_name FROM vendor_codes
UNION ALL SELECT 'rate_codes', rate_code_id, rate_code_description FROM rate_codes
UNION ALL SELECT 'payment_types', payment_type_id, payment_type_description FROM payment_codes"""

BUILD_ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone_name, service_zone,
  coalesce(Zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport'), false) AS is_airport,
  LocationID IN (264, 265) AS is_unknown_zone FROM taxi_zones"""

BUILD_VENDOR_DIMENSION_SQL = """
SELECT CAST(vendor_id AS INTEGER) AS vendor_id, vendor_name FROM vendor_codes
UNION ALL SELECT -1, 'Desconocido (codigo no documentado)'"""

BUILD_RATE_CODE_DIMENSION_SQL = """
SELECT CAST(rate_code_id AS INTEGER) AS rate_code_id, rate_code_description, rate_code_id IN (2, 3) AS is_airport_rate
FROM rate_codes"""

BUILD_PAYMENT_TYPE_DIMENSION_SQL = """
SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_description,
  payment_type_id IN (0, 1, 2) AS is_paid_trip FROM payment_codes"""

BUILD_DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, year(d) AS year,
  quarter(d) AS quarter, month(d) AS month,
  ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre',
   'Diciembre'][month(d)] AS month_name,
  strftime(d, '%Y-%m') AS year_month, day(d) AS day_of_month, isodow(d) AS day_of_week,
  ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][isodow(d)] AS day_name,
  weekofyear(d) AS iso_week, isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)"""

BUILD_TIME_DIMENSION_SQL = """
SELECT CAST(h AS INTEGER) AS time_key, CAST(h AS INTEGER) AS hour_of_day,
  lpad(CAST(h AS VARCHAR), 2, '0') || ':00-' || lpad(CAST(h AS VARCHAR), 2, '0') || ':59' AS hour_label,
  CASE WHEN h BETWEEN 0 AND 5 THEN 'Madrugada' WHEN h BETWEEN 6 AND 11 THEN 'Manana'
       WHEN h BETWEEN 12 AND 18 THEN 'Tarde' ELSE 'Noche' END AS day_part,
  h BETWEEN 16 AND 19 AS is_rush_hour_window
FROM range(24) t(h)"""

# Columns of jobs whose outputs also hold open values (hash text, build instants) -------------

VALID_FIRST_SILVER_CTE = AUDIT_CTE.replace(
    "ORDER BY loaded_at DESC, source_row_number,", "ORDER BY rejection_reason IS NULL DESC, loaded_at DESC, source_row_number,")

QUARANTINE_SQL = "WITH " + AUDIT_CTE + """
SELECT source_file, source_row_number, source_period, quality_result FROM classified
WHERE rejection_reason IS NOT NULL OR duplicate_rank > 1"""

STAR_JOIN_TRIPS_SQL = "WITH " + STAR_CTE + """
SELECT pd.full_date AS pickup_full_date, dd.full_date AS dropoff_full_date, pt.day_part AS pickup_day_part,
  dt.day_part AS dropoff_day_part, pz.zone_name AS pickup_zone_name, pz.borough AS pickup_borough,
  dz.zone_name AS dropoff_zone_name, dz.borough AS dropoff_borough, v.vendor_name, r.rate_code_description,
  p.payment_type_description, f.total_amount
FROM fact f
JOIN dim_date pd ON f.pickup_date_key = pd.date_key JOIN dim_date dd ON f.dropoff_date_key = dd.date_key
JOIN dim_time pt ON f.pickup_time_key = pt.time_key JOIN dim_time dt ON f.dropoff_time_key = dt.time_key
JOIN dim_zone pz ON f.pickup_location_id = pz.location_id JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id
JOIN dim_vendor v ON f.vendor_id = v.vendor_id JOIN dim_rate_code r ON f.rate_code_id = r.rate_code_id
JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id"""

BRONZE_STATED_SQL = f"""
SELECT {_RAW_COLS}, source_file AS _source_file,
  try_cast(nullif(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}'), '') || '-01' AS DATE) AS _source_period,
  source_row_number AS _source_row_number, loaded_at AS _loaded_at
FROM trip_records"""

REFRESHED_BRONZE_STATED_SQL = f"""
SELECT {_RAW_COLS}, source_file AS _source_file,
  try_cast(nullif(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}'), '') || '-01' AS DATE) AS _source_period,
  source_row_number AS _source_row_number, loaded_at AS _loaded_at
FROM ({APPLY_FILE_RELOADS_SQL})"""
