"""DuckDB reference queries for cross-checking the stay analytics jobs on small datasets."""

from stayflow.layers.sql import PRICE_PREDICTION, SILVER_PROPERTIES


def latest_first_order(columns: str) -> str:
    """Build an ORDER BY list that sorts each space-separated column descending, nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split())


BOOKING_TIE_BREAKERS = (
    "user_id property_id check_in check_out guests_count total_amount status created_at"
)
REVIEW_TIE_BREAKERS = (
    "booking_id property_id user_id rating comment is_deleted created_at"
)

LATEST_BOOKINGS = f"""
FROM bookings QUALIFY row_number() OVER (
    PARTITION BY booking_id ORDER BY {latest_first_order(f"updated_at {BOOKING_TIE_BREAKERS}")}) = 1
"""

LATEST_REVIEWS = f"""
FROM reviews QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY {latest_first_order(f"updated_at {REVIEW_TIE_BREAKERS}")}) = 1
"""

RESERVATIONS_BASE = f"""
SELECT *, check_out - check_in AS stay_nights,
       date_trunc('month', check_in)::DATE AS check_in_month,
       status IS NOT DISTINCT FROM 'cancelled' AS cancelled
FROM ({LATEST_BOOKINGS}) WHERE check_in < check_out
"""

STAYS = f"FROM ({RESERVATIONS_BASE}) WHERE NOT cancelled"
LISTED_STAYS = f"FROM ({STAYS}) SEMI JOIN property_listings USING (property_id)"

STAY_NIGHTS = f"""
SELECT *, check_in + unnest(range(stay_nights))::INT AS night FROM ({LISTED_STAYS})
"""

OVERLAPPING_STAYS = f"""
WITH stays AS ({STAYS})
SELECT a.booking_id, property_id, a.check_in, a.check_out, count(*) AS overlap_count
FROM stays AS a JOIN stays AS b USING (property_id)
WHERE a.booking_id <> b.booking_id AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY ALL
"""

MONTHLY_OCCUPANCY = f"""
SELECT property_id, date_trunc('month', night)::DATE AS stay_month, count(*) AS booked_nights,
       count(DISTINCT night)::INT AS occupied_nights,
       count(DISTINCT night) / day(last_day(min(night))) AS occupancy_rate,
       sum(coalesce(total_amount, 0)::DOUBLE / stay_nights) AS earned_revenue
FROM ({STAY_NIGHTS}) GROUP BY 1, 2
"""

VACANCY_GAPS = f"""
SELECT property_id, night + 1 AS gap_start,
       lead(night) OVER (PARTITION BY property_id ORDER BY night) AS gap_end,
       (gap_end - gap_start)::INT AS vacant_nights
FROM (SELECT DISTINCT property_id, night FROM ({STAY_NIGHTS})) QUALIFY vacant_nights > 0
"""

IDLE_PROPERTIES = f"""
SELECT property_id, host_id, destination_id, last_check_out,
       (DATE '2025-07-01' - coalesce(last_check_out, created_at::DATE))::INT AS idle_days,
       pricing_recommendation
FROM ({SILVER_PROPERTIES})
LEFT JOIN (SELECT property_id, max(check_out) AS last_check_out FROM ({STAYS}) GROUP BY 1)
    USING (property_id)
LEFT JOIN (SELECT property_id, pricing_recommendation FROM ({PRICE_PREDICTION})) USING (property_id)
WHERE created_at < TIMESTAMP '2024-07-01' AND (last_check_out > DATE '2024-07-01') IS NOT TRUE
"""

MONTHLY_DESTINATION_REVENUE = f"""
WITH months AS (
    SELECT destination_id, check_in_month, count(*) AS stay_count,
           sum(stay_nights)::BIGINT AS nights, coalesce(sum(total_amount), 0) AS revenue
    FROM ({STAYS}) JOIN ({SILVER_PROPERTIES}) USING (property_id) GROUP BY 1, 2
)
SELECT this.*,
       sum(other.revenue) FILTER (other.check_in_month + INTERVAL 1 YEAR = this.check_in_month)
           AS revenue_year_before,
       sum(other.revenue) FILTER (year(other.check_in_month) = year(this.check_in_month))
           AS revenue_year_to_date
FROM months AS this JOIN months AS other
  ON other.destination_id = this.destination_id AND other.check_in_month <= this.check_in_month
GROUP BY ALL
"""

REALIZED_RATES = f"""
SELECT property_type, destination_id, count(*) AS stay_count,
       quantile_cont(total_amount::DOUBLE / stay_nights, 0.25) AS p25_rate,
       quantile_cont(total_amount::DOUBLE / stay_nights, 0.5) AS median_rate,
       quantile_cont(total_amount::DOUBLE / stay_nights, 0.75) AS p75_rate,
       sum(total_amount)::DOUBLE / sum(stay_nights) AS avg_nightly_rate,
       sum(total_amount)::DOUBLE / sum(stay_nights * base_price)::DOUBLE AS paid_to_listed
FROM ({STAYS}) JOIN ({SILVER_PROPERTIES}) USING (property_id)
WHERE total_amount > 0 AND base_price > 0 AND property_type IS NOT NULL GROUP BY 1, 2
"""

COHORT_RETENTION = f"""
WITH stays AS (
    SELECT *, min(check_in_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM ({LISTED_STAYS}) WHERE user_id IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS guests FROM stays GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, check_in_month)::INT AS months_since,
       count(DISTINCT user_id) AS active_guests, min(guests) AS cohort_size,
       active_guests / cohort_size AS retention_rate, coalesce(sum(total_amount), 0) AS revenue
FROM stays JOIN cohorts USING (cohort_month) GROUP BY 1, 2
"""

CANCELLATIONS = f"""
WITH booked AS (SELECT *, check_in - created_at::DATE AS ahead FROM ({RESERVATIONS_BASE}))
SELECT property_type,
       CASE WHEN ahead BETWEEN 0 AND 6 THEN '0-6' WHEN ahead BETWEEN 7 AND 29 THEN '7-29'
            WHEN ahead BETWEEN 30 AND 89 THEN '30-89' WHEN ahead > 89 THEN '90+'
            ELSE 'unknown' END AS lead_band,
       count(*) AS booking_count, count(*) FILTER (cancelled) AS cancelled_count,
       cancelled_count / booking_count AS cancellation_rate,
       coalesce(sum(total_amount), 0) AS booked_amount,
       coalesce(sum(total_amount) FILTER (cancelled), 0) AS cancelled_amount
FROM booked JOIN property_listings USING (property_id) GROUP BY 1, 2
"""

BOOKING_PACE = f"""
WITH moments AS (
    SELECT *, created_at::DATE <= check_in - days_before AND NOT (
               cancelled AND coalesce(updated_at::DATE <= check_in - days_before, true)) AS held
    FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90]) AS days_before FROM ({RESERVATIONS_BASE}))
    WHERE created_at IS NOT NULL
)
SELECT destination_id, check_in_month, days_before, count(*) FILTER (held) AS bookings_on_books,
       sum(if(held, stay_nights, 0))::BIGINT AS nights_on_books
FROM moments JOIN ({SILVER_PROPERTIES}) USING (property_id) GROUP BY 1, 2, 3
"""

RATING_TREND = """
WITH rated AS (
    SELECT property_id, created_at::DATE AS review_date, rating
    FROM reviews SEMI JOIN property_listings USING (property_id)
    WHERE NOT is_deleted AND rating IS NOT NULL AND created_at IS NOT NULL
)
SELECT property_id, review_date, count(*) OVER that_day AS day_count,
       count(*) OVER recent AS recent_count, avg(rating) OVER recent AS recent_rating,
       avg(rating) OVER (PARTITION BY property_id ORDER BY review_date) AS lifetime_rating
FROM rated
WINDOW that_day AS (PARTITION BY property_id, review_date),
       recent AS (PARTITION BY property_id ORDER BY review_date RANGE INTERVAL 89 DAY PRECEDING)
QUALIFY row_number() OVER that_day = 1
"""


def _quintile_sql(measure: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER ())::INT"


GUEST_VALUES = f"""
WITH visits AS (
    SELECT user_id, destination_id, check_in, total_amount,
           count(*) OVER (PARTITION BY user_id, destination_id) AS stays_there
    FROM ({STAYS}) JOIN ({SILVER_PROPERTIES}) USING (property_id)
    WHERE user_id IS NOT NULL AND check_in < DATE '2025-07-01'
), guests AS (
    SELECT user_id, count(*) AS stay_count, max(check_in) AS last_check_in,
           coalesce(sum(total_amount), 0) AS total_spend,
           first(destination_id ORDER BY stays_there DESC, destination_id)
               AS favourite_destination_id
    FROM visits GROUP BY 1
)
SELECT *, {_quintile_sql("last_check_in")} AS recency_score, {_quintile_sql("stay_count")} AS frequency_score,
       {_quintile_sql("total_spend")} AS spend_score
FROM guests
"""
