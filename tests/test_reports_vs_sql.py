"""Every report with a SQL statement of its result is compared with DuckDB
over the same tables, on the regular and the dirty ("odd") data."""

import pytest

from roadpulse.plans import behavior_timeliness as B
from roadpulse.plans import fleet_reports as FR
from roadpulse.plans import journey_reports as J
from roadpulse.plans import pipelines as P
from roadpulse.plans import telemetry_reports as T
from roadpulse.plans import visitor_reports as V
from tests.helpers import duck, frames_equal

EST = dict(rel_tol=0.025, abs_tol=1)

CASES = [
    (FR.car_violation_sums_5min, FR.VIOLATION_SUMS_SQL, ["car_id", "window_start"], {}),
    (FR.car_temperature_alerts, FR.TEMPERATURE_ALERTS_SQL, ["reading_id"], {}),
    (FR.car_speed_means_5min, FR.SPEED_MEANS_5MIN_SQL, ["car_id", "window_start"], {}),
    (FR.car_speed_means_arrival_10s, FR.SPEED_MEANS_ARRIVAL_SQL, ["car_id", "window_start"], {}),
    (FR.car_position_projection, FR.POSITION_PROJECTION_SQL, ["reading_id"], {}),
    (FR.car_running_violation_count, FR.RUNNING_VIOLATIONS_SQL, ["reading_id"], {}),
    (T.vehicle_speed_stats_minute, T.SPEED_STATS_MINUTE_SQL, ["vehicle_id", "window_start"], {}),
    (T.vehicle_overspeed_tags, T.OVERSPEED_TAGS_SQL, ["telemetry_id"], {}),
    (T.vehicle_overspeed_stats_minute, T.OVERSPEED_STATS_MINUTE_SQL, ["vehicle_id", "window_start"], {}),
    (T.repeated_overspeed_alerts, T.REPEATED_OVERSPEED_SQL, ["telemetry_id"], {}),
    (T.vehicle_late_readings, T.LATE_READINGS_SQL, ["telemetry_id"], {}),
    (T.vehicle_speed_stats_on_time, T.SPEED_STATS_ON_TIME_SQL, ["vehicle_id", "window_start"], {}),
    (T.latest_vehicle_info, T.LATEST_VEHICLE_INFO_SQL, ["vehicle_id"], {}),
    (T.vehicle_info_history, T.VEHICLE_INFO_HISTORY_SQL, ["change_id"], {}),
    (T.enrich_telemetry_latest, T.ENRICH_LATEST_SQL, ["telemetry_id"], {}),
    (T.enrich_telemetry_as_of, T.ENRICH_AS_OF_SQL, ["telemetry_id"], {}),
    (T.model_overspeed_stats, T.MODEL_OVERSPEED_SQL, ["model", "window_start"], {}),
    (T.owner_overspeed_stats, T.OWNER_OVERSPEED_SQL, ["owner", "window_start"], {}),
    (T.telemetry_stream_metrics, T.TELEMETRY_METRICS_EXACT_SQL, ["minute_start"], EST),
    (B.behavior_late_events, B.LATE_EVENTS_SQL, ["event_id"], {}),
    (B.product_uv_on_time, B.UV_ON_TIME_SQL, ["product_id", "window_start"], {}),
    (B.product_trailing_uv_on_time, B.TRAILING_ON_TIME_EXACT_SQL, ["product_id", "window_end"], EST),
    (B.minute_bucket_revisions, B.BUCKET_REVISIONS_EXACT_SQL, ["product_id", "window_start"], EST),
    (B.behavior_stream_metrics, B.BEHAVIOR_METRICS_EXACT_SQL, ["minute_start"], EST),
    (V.product_uv_sliding_hour_exact, V.SLIDING_HOUR_EXACT_SQL, ["product_id", "window_start"], {}),
    (V.product_trailing_uv_exact, V.TRAILING_HOUR_EXACT_SQL, ["product_id", "window_end"], {}),
    (P.car_speed_means_job, P.CAR_SPEED_MEANS_JOB_SQL, ["car_id", "window_start"], {}),
    (P.fleet_violation_sums_job, P.FLEET_VIOLATION_SUMS_JOB_SQL, ["car_id", "window_start"], {}),
    (P.fleet_speed_means_job, P.FLEET_SPEED_MEANS_JOB_SQL, ["car_id", "window_start"], {}),
    (P.fleet_temperature_alerts_job, P.FLEET_TEMPERATURE_ALERTS_JOB_SQL, ["kafka_partition", "kafka_offset"], {}),
    (P.click_late_drops, P.CLICK_LATE_DROPS_SQL, ["kafka_partition", "kafka_offset"], {}),
    (P.car_current_state_job, P.CAR_CURRENT_STATE_SQL, ["car_id"], {}),
    (T.vehicle_trips, T.VEHICLE_TRIPS_SQL, ["vehicle_id", "start_ms"], {}),
    (V.product_conversion_daily, V.CONVERSION_DAILY_SQL, ["product_id", "day_start"], {}),
    (B.product_uv_late_corrections, B.LATE_CORRECTIONS_SQL, ["product_id", "window_end"], {}),
    (J.user_visits, J.USER_VISITS_SQL, ["user_id", "start_ms"], {}),
    (J.abandoned_carts_job, J.ABANDONED_CARTS_SQL, ["user_id", "product_id", "carted_ms"], {}),
    (T.fleet_owner_scorecard, T.OWNER_SCORECARD_SQL, ["owner", "day_start"], {}),
    (P.product_uv_bucketed_job, P.BUCKETED_UV_EXACT_SQL, ["product_id", "window_end"], EST),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, data, fn, sql, keys, tol):
    base = f"{data_root}/{data}"
    got = fn(spark, base).toPandas()
    want = duck(base, sql)
    if tol:
        # Estimating reports may carry more columns than their exact statement.
        got = got[list(want.columns)]
    assert list(got.columns) == list(want.columns)
    assert frames_equal(got, want, keys, **tol) == []
