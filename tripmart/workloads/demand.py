"""Ready-made demand reports over the trip source, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import demand
from tripmart.workloads.common import trips


def company_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trips split across companies each month."""
    return demand.company_monthly_share(trips(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips for each weekday and hour."""
    return demand.hourly_demand_profile(trips(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's trips beside the usual level of its weekday."""
    return demand.unusual_days(trips(spark, data_dir))


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's working shifts."""
    return demand.vehicle_shifts(trips(spark, data_dir))


_TRIPS = """
t AS (
  SELECT timezone('UTC', trip_start_timestamp) AS start, timezone('UTC', trip_end_timestamp) AS finish,
         CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, taxi_id, company,
         CAST(trip_total AS DECIMAL(38,9)) AS total
  FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL
)"""
_CALENDAR = """
c AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM t)"""
# all characters that Unicode calls white space
_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

COMPANY_MONTHLY_SHARE_SQL = f"""WITH {_TRIPS},
n AS (
  SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, total,
         CASE WHEN regexp_replace(coalesce(company, ''), '{_SPACE}', '', 'g') = '' THEN 'Unknown' ELSE company END AS company
  FROM t
),
k AS (SELECT *, lower(trim(regexp_replace(company, '{_SPACE}', ' ', 'g'))) AS name FROM n),
s AS (
  SELECT name, company, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, company) AS place FROM k GROUP BY name, company
)
SELECT month, s.company, count(*) AS trips_cnt, CAST(sum(total) AS DECIMAL(38,9)) AS revenue_total,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM k JOIN s ON s.name = k.name AND place = 1 GROUP BY month, s.company"""

HOURLY_DEMAND_PROFILE_SQL = f"""WITH {_TRIPS}, {_CALENDAR},
d AS (SELECT isodow(trip_date) AS weekday, count(*) AS days FROM c GROUP BY 1),
h AS (SELECT isodow(trip_date) AS weekday, hour(start) AS hour, count(*) AS n FROM t GROUP BY 1, 2)
SELECT CAST(d.weekday AS INTEGER) AS weekday, CAST(r.hour AS INTEGER) AS hour, days, coalesce(n, 0) AS trips_cnt, coalesce(n, 0) / days AS avg_trips
FROM d CROSS JOIN range(24) r(hour) LEFT JOIN h ON h.weekday = d.weekday AND h.hour = r.hour"""

UNUSUAL_DAYS_SQL = f"""WITH {_TRIPS}, {_CALENDAR},
d AS (SELECT c.trip_date, count(t.trip_date) AS trips_cnt FROM c LEFT JOIN t USING (trip_date) GROUP BY 1),
u AS (
  SELECT d.trip_date, d.trips_cnt, CAST(median(o.trips_cnt) AS DOUBLE) AS usual_trips
  FROM d LEFT JOIN d o ON isodow(o.trip_date) = isodow(d.trip_date) AND o.trip_date <> d.trip_date GROUP BY 1, 2
)
SELECT *, trips_cnt / nullif(usual_trips, 0) AS ratio FROM u"""

VEHICLE_SHIFTS_SQL = f"""WITH {_TRIPS},
v AS (SELECT taxi_id, start, greatest(start, coalesce(finish, start)) AS finish, total FROM t WHERE taxi_id <> ''),
b AS (
  SELECT *, max(finish) OVER (PARTITION BY taxi_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM v
),
s AS (
  SELECT *, sum(CASE WHEN busy IS NULL OR start - busy >= INTERVAL 8 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY taxi_id ORDER BY start ROWS UNBOUNDED PRECEDING) AS shift
  FROM b
)
SELECT taxi_id, timezone('UTC', min(start)) AS shift_start, timezone('UTC', max(finish)) AS shift_end, count(*) AS trips_cnt,
       CAST(sum(total) AS DECIMAL(38,9)) AS revenue_total
FROM s GROUP BY taxi_id, shift"""
