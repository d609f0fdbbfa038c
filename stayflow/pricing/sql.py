"""DuckDB reference queries for cross-checking the pricing analyses on small datasets."""

from stayflow.layers.sql import (
    PRICING_RECOMMENDATIONS,
    RAW_SCORES,
    SILVER_PROPERTIES,
    priced,
    override_sources,
)
from stayflow.stays.sql import STAYS

HAS_POSITION = """abs(property_latitude) <= 90 AND abs(property_longitude) <= 180
      AND (property_latitude, property_longitude) <> (0, 0)"""

# Haversine distance between listings a and b.
METRES_APART = """2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(a.property_latitude - b.property_latitude) / 2), 2)
        + cos(radians(a.property_latitude)) * cos(radians(b.property_latitude))
        * pow(sin(radians(a.property_longitude - b.property_longitude) / 2), 2))))"""

SEGMENT_BENCHMARKS = f"""
SELECT property_type, destination_id, count(*) AS properties_in_segment,
       avg(base_price)::DOUBLE AS avg_price, quantile_cont(base_price::DOUBLE, 0.25) AS p25_price,
       quantile_cont(base_price::DOUBLE, 0.75) AS p75_price
FROM ({SILVER_PROPERTIES}) GROUP BY 1, 2
"""

SEGMENT_PEER_MEANS = f"""
SELECT property_id, property_type, destination_id, booking_count, avg_review_rating,
       peer_bookings / peer_count AS avg_bookings_in_segment,
       peer_stars / rated / 100 AS avg_rating_in_segment
FROM ({RAW_SCORES})
"""

PRICE_OUTLIERS = f"""
SELECT property_id, property_type, destination_id, base_price,
       low::DOUBLE AS p25_price, high::DOUBLE AS p75_price,
       if(base_price < low, 'low', 'high') AS side
FROM (SELECT *, quartiles[1] AS low, quartiles[2] AS high FROM ({RAW_SCORES}))
WHERE base_price NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
"""

PRICING_RULE_SCENARIOS = f"""
WITH scores AS ({RAW_SCORES}), outcomes AS (
    SELECT 'standard' AS scenario, * FROM ({priced("FROM scores")})
    UNION ALL SELECT 'symmetric_rating_cap', * FROM ({priced("FROM scores", min_premium=-200)})
    UNION ALL SELECT 'strong_demand', * FROM ({priced("FROM scores", demand_percent=30)})
    UNION ALL SELECT 'narrow_band', * FROM ({priced("FROM scores", band=10)})
)
SELECT tried.scenario, tried.label AS pricing_recommendation, count(*) AS property_count,
       count(*) FILTER (tried.label <> standard.label) AS changed_count,
       sum(tried.proposal) AS predicted_total
FROM outcomes AS tried JOIN outcomes AS standard USING (property_id)
WHERE standard.scenario = 'standard' GROUP BY 1, 2
"""

REPRICING_OPPORTUNITY = f"""
WITH sold AS (
    SELECT *, (SELECT coalesce(sum(check_out - check_in), 0)::BIGINT FROM bookings
               WHERE bookings.property_id = advice.property_id AND check_in < check_out) AS nights
    FROM ({PRICING_RECOMMENDATIONS}) AS advice WHERE actual_price IS NOT NULL
)
SELECT destination_id, label AS pricing_recommendation, count(*) AS property_count,
       sum(nights)::BIGINT AS booked_nights, sum(nights * actual_price) AS revenue_at_listed,
       sum(nights * proposal) AS revenue_at_predicted,
       revenue_at_predicted - revenue_at_listed AS revenue_gap
FROM sold GROUP BY 1, 2
"""

_ADOPTION_PASSES = ", ".join(f"""
pass_{iteration + 1} AS MATERIALIZED (
    SELECT property_id, property_type, destination_id, base_price, raw_demand, raw_premium, priced,
           adopted AS actual_price, moves + (adopted IS DISTINCT FROM actual_price)::INT AS moves,
           (sum(adopted) OVER (PARTITION BY destination_id, property_type) * 100)::HUGEINT
               AS peer_cents
    FROM (SELECT *, if(label = 'OPTIMALLY PRICED', actual_price, proposal) AS adopted
          FROM ({priced(f"FROM pass_{iteration}")}))
)""" for iteration in range(10))

SETTLED_PRICES = f"""
WITH pass_0 AS (SELECT *, 0 AS moves FROM ({RAW_SCORES})), {_ADOPTION_PASSES}
SELECT property_id, base_price AS actual_price, settled.actual_price AS final_price,
       moves AS times_repriced, label AS final_recommendation
FROM ({priced("FROM pass_10")}) AS settled
"""

NEARBY_COMPARABLES = f"""
WITH placed AS (FROM ({SILVER_PROPERTIES}) WHERE base_price IS NOT NULL AND {HAS_POSITION}),
pairs AS (
    SELECT a.property_id, b.property_id AS comparable_id,
           round({METRES_APART})::INT AS distance_m, b.base_price AS comparable_price
    FROM placed AS a JOIN placed AS b USING (property_type, destination_id)
    WHERE a.property_id <> b.property_id
)
SELECT property_id,
       row_number() OVER (PARTITION BY property_id ORDER BY distance_m, comparable_id)::INT
           AS comparable_rank,
       comparable_id, distance_m, comparable_price
FROM pairs WHERE distance_m <= 5000 QUALIFY comparable_rank <= 5
"""


def _advice_outcomes_sql(as_of_date: str) -> str:
    sources = ("property_listings", "bookings", "reviews")
    as_of_sources = {
        table: f"FROM {table} WHERE created_at < {as_of_date}" for table in sources
    }
    return f"""
SELECT {as_of_date} AS advice_day, label AS pricing_recommendation,
       count(DISTINCT advice.property_id) AS property_count,
       count(DISTINCT stay.property_id) AS booked_properties, count(booking_id) AS stay_count,
       coalesce(sum(stay_nights), 0)::BIGINT AS nights, coalesce(sum(total_amount), 0) AS revenue
FROM ({override_sources(PRICING_RECOMMENDATIONS, **as_of_sources)}) AS advice
LEFT JOIN (FROM ({STAYS}) WHERE date_trunc('quarter', created_at) = {as_of_date}) AS stay
       ON stay.property_id = advice.property_id
GROUP BY label
"""


ADVICE_OUTCOMES = " UNION ALL ".join(
    _advice_outcomes_sql(f"(DATE '2023-04-01' + INTERVAL {3 * quarter} MONTH)::DATE")
    for quarter in range(9)
)
