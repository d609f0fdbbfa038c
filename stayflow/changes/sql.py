"""DuckDB reference queries for cross-checking the jobs that process the update tables."""

from stayflow.layers.sql import (
    PRICING_RECOMMENDATIONS,
    PROPERTY_PERFORMANCE,
    override_sources,
)
from stayflow.stays.sql import (
    BOOKING_TIE_BREAKERS,
    LATEST_BOOKINGS,
    REVIEW_TIE_BREAKERS,
    latest_first_order,
)

_LISTING_TIEBREAKERS = """host_id destination_id title description base_price property_type max_guests
    bedrooms bathrooms property_latitude property_longitude created_at"""


def _latest_records_sql(
    snapshot: str, updates: str, key: str, tie_breakers: str
) -> str:
    return f"""
SELECT * EXCLUDE (received_at) FROM (FROM {snapshot} UNION ALL BY NAME FROM {updates})
QUALIFY row_number() OVER (
    PARTITION BY {key} ORDER BY {latest_first_order(f"updated_at received_at {tie_breakers}")}) = 1
"""


MERGED_BOOKINGS = _latest_records_sql(
    "bookings", "booking_updates", "booking_id", BOOKING_TIE_BREAKERS
)
MERGED_REVIEWS = _latest_records_sql(
    "reviews", "review_updates", "review_id", REVIEW_TIE_BREAKERS
)
MERGED_LISTINGS = _latest_records_sql(
    "property_listings", "listing_updates", "property_id", _LISTING_TIEBREAKERS
)

CURRENT_BOOKINGS = f"""
FROM ({LATEST_BOOKINGS})
JOIN (SELECT booking_id, count(*) AS source_rows FROM bookings GROUP BY 1) USING (booking_id)
"""

BOOKING_CHANGES = f"""
SELECT merged.*, CASE WHEN original.booking_id IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM original THEN 'updated'
                      ELSE 'unchanged' END AS change_kind
FROM ({MERGED_BOOKINGS}) AS merged
LEFT JOIN ({LATEST_BOOKINGS}) AS original ON original.booking_id = merged.booking_id
"""

ACTIVE_MERGED_REVIEWS = (
    f"SELECT * EXCLUDE (is_deleted) FROM ({MERGED_REVIEWS}) WHERE NOT is_deleted"
)

LISTING_HISTORY = f"""
WITH states AS (
    SELECT property_id, base_price, property_type, destination_id, NULL::TIMESTAMP AS valid_from
    FROM property_listings
    UNION ALL
    SELECT property_id, base_price, property_type, destination_id, updated_at
    FROM listing_updates WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_id, updated_at
        ORDER BY {latest_first_order("received_at base_price property_type destination_id")}) = 1
), starts AS (
    FROM (SELECT *, struct_pack(base_price, property_type, destination_id) AS state FROM states)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY property_id ORDER BY valid_from NULLS FIRST)
)
SELECT property_id, row_number() OVER timeline::INT AS version_no,
       base_price, property_type, destination_id, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW timeline AS (PARTITION BY property_id ORDER BY valid_from NULLS FIRST)
"""

PRICES_AT_BOOKING = f"""
WITH made AS (
    SELECT booking_id, property_id, created_at FROM bookings
    UNION SELECT booking_id, property_id, created_at FROM booking_updates
)
SELECT made.*, if(u.property_id IS NULL, l.base_price, u.base_price) AS price_at_booking,
       u.updated_at AS price_since,
       CASE WHEN u.property_id IS NOT NULL THEN 'update'
            WHEN l.property_id IS NOT NULL THEN 'snapshot' ELSE 'none' END AS price_source
FROM made
LEFT JOIN property_listings AS l ON l.property_id = made.property_id
LEFT JOIN listing_updates AS u
  ON u.property_id = made.property_id AND u.updated_at <= made.created_at
QUALIFY row_number() OVER (
    PARTITION BY made.booking_id, made.property_id, made.created_at
    ORDER BY {latest_first_order("u.updated_at u.received_at u.base_price")}) = 1
"""


def changed_recommendations_sql(**tables: str) -> str:
    """Build SQL to find listings whose recommendation changes when source tables are overridden."""
    return f"""
SELECT property_id,
       CASE WHEN earlier.label IS NULL THEN 'added' WHEN later.label IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change_kind,
       earlier.actual_price AS old_actual_price, later.actual_price AS new_actual_price,
       earlier.proposal AS old_predicted_price, later.proposal AS new_predicted_price,
       earlier.label AS old_recommendation, later.label AS new_recommendation
FROM ({PRICING_RECOMMENDATIONS}) AS earlier
FULL JOIN ({override_sources(PRICING_RECOMMENDATIONS, **tables)}) AS later USING (property_id)
WHERE earlier.label IS DISTINCT FROM later.label
"""


CURRENT_PERFORMANCE = override_sources(
    PROPERTY_PERFORMANCE,
    bookings=MERGED_BOOKINGS,
    reviews=MERGED_REVIEWS,
    property_listings=MERGED_LISTINGS,
)

CHANGED_RECOMMENDATIONS = changed_recommendations_sql(property_listings=MERGED_LISTINGS)

BACKFILLED_MONTHS = """
SELECT date_trunc('month', check_in)::DATE AS check_in_month, count(*) AS row_count,
       count(received_at) AS added_rows, sum(check_out - check_in)::BIGINT AS nights,
       coalesce(sum(total_amount), 0) AS amount, added_rows > 0 AS rewritten
FROM (FROM bookings UNION ALL BY NAME FROM booking_updates)
SEMI JOIN property_listings USING (property_id)
WHERE check_in < check_out GROUP BY 1
"""
