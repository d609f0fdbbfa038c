"""DuckDB reference queries for the streaming results after all input has been processed."""

from stayflow.layers.sql import SILVER_PROPERTIES
from stayflow.stays.sql import BOOKING_TIE_BREAKERS, latest_first_order

BOOKING_STATUS = f"""
WITH winners AS (
    FROM booking_updates QUALIFY row_number() OVER (
        PARTITION BY booking_id
        ORDER BY {latest_first_order(f"updated_at received_at {BOOKING_TIE_BREAKERS}")}) = 1
)
SELECT destination_id, status, count(*) AS booking_count,
       sum(check_out - check_in)::BIGINT AS nights, coalesce(sum(total_amount), 0) AS amount
FROM winners JOIN property_listings USING (property_id)
WHERE check_in < check_out GROUP BY 1, 2
"""

DAILY_DEMAND = f"""
SELECT destination_id, made.created_at::DATE AS booking_day,
       count(DISTINCT booking_id) AS new_bookings, count(DISTINCT property_id) AS booked_properties,
       min(received_at) AS first_received_at
FROM booking_updates AS made JOIN ({SILVER_PROPERTIES}) USING (property_id)
WHERE check_in < check_out
  AND received_at BETWEEN made.created_at AND made.created_at + INTERVAL 72 HOUR
GROUP BY 1, 2
"""

REVIEW_MATCHES = """
SELECT DISTINCT review_id, booking_id, property_id, check_out, reviews.created_at AS reviewed_at,
       (reviews.created_at::DATE - check_out)::INT AS days_to_review
FROM bookings JOIN reviews USING (booking_id, property_id)
WHERE check_in < check_out AND NOT is_deleted AND days_to_review BETWEEN 0 AND 30
"""
