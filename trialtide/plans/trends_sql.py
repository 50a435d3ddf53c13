"""SQL implementations of the time-series jobs."""

from trialtide.plans.inputs_sql import OFFER_COHORT


def _date_spine_sql(table: str, time_col: str, date_col: str) -> str:
    return f"""(
        SELECT unnest(generate_series(min({time_col})::DATE, max({time_col})::DATE, INTERVAL 1 DAY))::DATE
            AS {date_col}
        FROM {table}
    )"""


_SIGNUP_DATES = _date_spine_sql("cohort", "create_time", "signup_date")

_DAILY_SIGNUPS = f"""
    daily AS (
        SELECT signup_date, count(user_uid) AS signups, avg(success) AS observed
        FROM {_SIGNUP_DATES} LEFT JOIN cohort ON create_time::DATE = signup_date GROUP BY signup_date
    )"""

ROLLING_CONVERSION_BANDS = f"""
    WITH {OFFER_COHORT},
    windows AS (
        SELECT create_time::DATE AS signup_date, avg(success) OVER recent AS rate,
            stddev_pop(success) OVER recent AS deviation
        FROM cohort
        WINDOW recent AS (
            ORDER BY epoch_us(create_time) RANGE BETWEEN 431999999999 PRECEDING AND CURRENT ROW
        )
    )
    SELECT signup_date, count(rate) AS signups, avg(rate) AS rolling_rate,
        avg(deviation) AS rolling_std,
        rolling_rate - rolling_std AS band_low, rolling_rate + rolling_std AS band_high
    FROM {_SIGNUP_DATES} LEFT JOIN windows USING (signup_date) GROUP BY signup_date"""

ROLLING_SIGNUP_VOLUME = f"""
    WITH {OFFER_COHORT}, {_DAILY_SIGNUPS}
    SELECT *, volume_mean - volume_std AS band_low, volume_mean + volume_std AS band_high
    FROM (
        SELECT signup_date, signups,
            if(count(*) OVER recent = 5, avg(signups) OVER recent, NULL) AS volume_mean,
            if(count(*) OVER recent = 5, stddev_pop(signups) OVER recent, NULL) AS volume_std
        FROM daily WINDOW recent AS (ORDER BY signup_date ROWS 4 PRECEDING)
    )"""

ROLLING_VISIT_SIGNUP_RATE = f"""
    SELECT *, if(count(signup_rate) OVER recent = 4, avg(signup_rate) OVER recent, NULL) AS moving_rate
    FROM (
        SELECT visit_day, count(visit_date) AS visit_count, count(*) FILTER (has_signup) AS signups,
            signups / nullif(count(has_signup), 0) AS signup_rate
        FROM {_date_spine_sql("visits", "visit_date", "visit_day")}
        LEFT JOIN visits ON visit_date::DATE = visit_day GROUP BY visit_day
    ) WINDOW recent AS (ORDER BY visit_day ROWS 3 PRECEDING)"""

ROLLING_SIGNUPS_BY_PLATFORM = """
    SELECT *, if(count(*) OVER recent = 5, avg(signups) OVER recent, NULL) AS moving_signups
    FROM (
        SELECT platform, visit_date::DATE AS visit_day, count(*) FILTER (has_signup) AS signups
        FROM visits WHERE visit_date IS NOT NULL AND platform IS NOT NULL GROUP BY ALL
    ) WINDOW recent AS (PARTITION BY platform ORDER BY visit_day ROWS 4 PRECEDING)"""

CONVERSION_SEASONALITY = f"""
    WITH {OFFER_COHORT}, {_DAILY_SIGNUPS},
    trended AS (
        SELECT *, dayofweek(signup_date) AS weekday,
            if(count(observed) OVER around = 7, avg(observed) OVER around, NULL) AS trend
        FROM daily WINDOW around AS (ORDER BY signup_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    ),
    seasons AS (
        SELECT weekday, if(count(effect) OVER () = 7, effect - avg(effect) OVER (), NULL) AS seasonal
        FROM (SELECT weekday, avg(observed - trend) AS effect FROM trended GROUP BY weekday)
    )
    SELECT signup_date, observed, trend, seasonal, observed - trend - seasonal AS residual
    FROM trended JOIN seasons USING (weekday)"""
