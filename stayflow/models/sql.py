"""DuckDB reference queries for validating the exactly specified parts of the model outputs."""

from stayflow.layers.sql import LISTING_ACTIVITY, SILVER_BOOKINGS, SILVER_PROPERTIES
from stayflow.stays.sql import LATEST_REVIEWS, RESERVATIONS_BASE

PRICE_ELASTICITY = f"""
WITH points AS (
    SELECT *, ln(base_price::DOUBLE) AS x, ln(1 + booking_count) AS y
    FROM ({LISTING_ACTIVITY}) WHERE base_price > 0 AND property_type IS NOT NULL
)
SELECT property_type, destination_id, count(*) AS property_count,
       regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY 1, 2 HAVING count(*) >= 10 AND count(DISTINCT base_price) >= 2
"""

BASELINE_PRICES = f"""
WITH typed AS (
    SELECT *, CASE WHEN (base_price > 0) IS NOT TRUE THEN 'unpriced'
                   WHEN property_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_role,
           if(data_role = 'train', base_price::DOUBLE, NULL) AS seen
    FROM ({SILVER_PROPERTIES}) WHERE property_type IS NOT NULL
)
SELECT property_id, data_role, base_price AS actual_price,
       coalesce(median(seen) OVER (PARTITION BY destination_id, property_type),
                median(seen) OVER ()) AS baseline_price
FROM typed
"""

CANCELLATION_OUTCOMES = f"""
SELECT booking_id,
       CASE WHEN (status IN ('cancelled', 'completed')) IS NOT TRUE THEN 'open'
            WHEN booking_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_role,
       if(data_role = 'open', NULL, cancelled) AS was_cancelled
FROM ({RESERVATIONS_BASE}) SEMI JOIN property_listings USING (property_id)
"""

OPEN_BOOKINGS = f"""
SELECT destination_id, check_in_month, count(*) AS open_bookings,
       coalesce(sum(total_amount), 0) AS open_amount
FROM ({RESERVATIONS_BASE}) JOIN property_listings USING (property_id)
WHERE check_in >= DATE '2025-07-01'
  AND regexp_full_match(status, ' *(cancell?ed|completed) *', 'i') IS NOT TRUE
GROUP BY 1, 2
"""

COMMENTED_REVIEWS = f"""
SELECT review_id,
       CASE WHEN (rating BETWEEN 1 AND 5) IS NOT TRUE THEN 'unrated'
            WHEN review_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_role,
       rating
FROM ({LATEST_REVIEWS}) WHERE NOT is_deleted AND regexp_matches(comment, '[^ ]')
"""

WEEKLY_ARRIVALS = f"""
WITH weekly AS (
    SELECT destination_id, date_trunc('week', check_in)::DATE AS week_start,
           count(DISTINCT booking_id) AS arrivals
    FROM ({SILVER_BOOKINGS}) GROUP BY 1, 2
), last_year AS (
    SELECT destination_id, sum(arrivals) / 52 AS mean FROM weekly
    WHERE DATE '2025-04-07' - week_start BETWEEN 7 AND 364 GROUP BY 1
)
SELECT destination_id, week_start, coalesce(arrivals, 0) AS actual_arrivals,
       coalesce(mean, 0) AS baseline_arrivals
FROM (SELECT destination_id, DATE '2025-04-07' + 7 * unnest(range(12))::INT AS week_start
      FROM destinations)
LEFT JOIN weekly USING (destination_id, week_start) LEFT JOIN last_year USING (destination_id)
"""

GUEST_LISTING_PAIRS = f"""
SELECT user_id, property_id, min(created_at) < TIMESTAMP '2025-04-01' AS is_history
FROM ({SILVER_BOOKINGS}) WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

GUEST_SCORES = """
SELECT property_id, user_id, avg(rating) AS score
FROM reviews SEMI JOIN property_listings USING (property_id)
WHERE NOT is_deleted AND rating BETWEEN 1 AND 5 AND user_id IS NOT NULL GROUP BY 1, 2
"""
