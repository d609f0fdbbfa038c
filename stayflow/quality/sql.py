"""DuckDB reference queries for cross-checking the data quality jobs on small datasets."""

from stayflow.changes.sql import changed_recommendations_sql
from stayflow.layers.sql import SILVER_PROPERTIES
from stayflow.pricing.sql import HAS_POSITION, METRES_APART
from stayflow.sources.schemas import SNAPSHOTS
from stayflow.stays.sql import LATEST_BOOKINGS, LATEST_REVIEWS, STAYS

_IS_LISTED = (
    "coalesce(property_id IN (SELECT property_id FROM property_listings), false)"
)

CHECKOUT_COUNTS = f"""
SELECT 'valid_checkout' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (check_in < check_out) AS passed_rows,
       checked_rows - passed_rows AS dropped_rows,
       count(*) FILTER (check_in IS NULL OR check_out IS NULL) AS null_date_rows,
       count(*) FILTER (check_in = check_out) AS same_day_rows,
       count(*) FILTER (check_in > check_out) AS reversed_rows
FROM bookings WHERE {_IS_LISTED}
"""

REJECTED_BOOKINGS = f"""
FROM (SELECT *, CASE WHEN NOT {_IS_LISTED} THEN 'unknown_property'
                     WHEN check_in IS NULL OR check_out IS NULL THEN 'null_date'
                     WHEN check_in = check_out THEN 'same_day'
                     WHEN check_in > check_out THEN 'reversed' END AS reject_reason
      FROM bookings)
WHERE reject_reason IS NOT NULL
"""

RULE_REPORT = """
WITH checked AS (
    SELECT date_trunc('month', bookings.created_at)::DATE AS created_month,
           unnest(['valid_checkout', 'positive_amount', 'known_status', 'within_capacity',
                   'booked_ahead']) AS rule_name,
           unnest([check_in < check_out, total_amount > 0,
                   status IN ('pending', 'confirmed', 'completed', 'cancelled'),
                   guests_count BETWEEN 1 AND max_guests,
                   bookings.created_at::DATE <= check_in]) AS passed
    FROM bookings JOIN property_listings USING (property_id)
)
SELECT rule_name, created_month, count(*) AS checked_rows,
       count(*) FILTER (passed IS NOT TRUE) AS failed_rows,
       failed_rows / checked_rows AS failure_rate
FROM checked GROUP BY 1, 2
"""

LAYER_RECONCILIATION = f"""
WITH traced AS (
    SELECT *, date_trunc('month', created_at)::DATE AS created_month,
           CASE WHEN NOT {_IS_LISTED} THEN 'no_property'
                WHEN (check_in < check_out) IS NOT TRUE THEN 'invalid_stay'
                WHEN property_id IN (SELECT property_id FROM ({SILVER_PROPERTIES})) THEN 'in_gold'
                ELSE 'silver_only' END AS outcome
    FROM bookings
)
SELECT created_month, outcome, count(*) AS row_count, count(DISTINCT booking_id) AS booking_count,
       coalesce(sum(total_amount), 0) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY created_month) AS row_share
FROM traced GROUP BY 1, 2
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       if('{dtype}' = 'string', count(*) FILTER ({column}::VARCHAR SIMILAR TO ' *'), NULL)
           AS blank_count,
       if('{dtype}' = 'string', max(length({column}::VARCHAR)), NULL)::INT AS max_length
FROM {table}
""" for table, columns in SNAPSHOTS.items() for column, dtype in columns.items())

REPEATED_KEYS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, {key} AS record_id, count(*) AS row_count,
       count(DISTINCT whole_row) AS version_count,
       if(version_count = 1, 'copies', 'conflict') AS finding, max(updated_at) AS last_updated_at
FROM {table} AS whole_row GROUP BY {key} HAVING count(*) > 1
""" for table, key in (("bookings", "booking_id"), ("reviews", "review_id")))

FOREIGN_KEY_HEALTH = " UNION ALL ".join(
    f"""
SELECT '{child}.{key}' AS child_column, count(*) AS child_rows,
       count(*) - count({key}) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys,
       (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key}))
           AS unused_parent_keys
FROM (SELECT {key}, if({key} IN (SELECT {key} FROM {parent}), NULL, {key}) AS orphan FROM {child})
"""
    for child, key, parent in (
        ("property_listings", "destination_id", "destinations"),
        ("bookings", "property_id", "property_listings"),
        ("reviews", "property_id", "property_listings"),
        ("reviews", "booking_id", "bookings"),
    )
)

REVIEW_VERDICTS = f"""
SELECT review_id, r.property_id, r.booking_id,
       CASE WHEN r.booking_id IS NULL THEN 'no_booking'
            WHEN b.booking_id IS NULL THEN 'unknown_booking'
            WHEN (r.property_id = b.property_id) IS NOT TRUE THEN 'other_property'
            WHEN (r.user_id = b.user_id) IS NOT TRUE THEN 'other_guest'
            WHEN status = 'cancelled' OR (check_in < check_out) IS NOT TRUE THEN 'no_stay'
            WHEN r.created_at IS NULL OR r.created_at::DATE < check_out THEN 'too_early'
            ELSE 'verified' END AS verdict
FROM ({LATEST_REVIEWS}) AS r LEFT JOIN ({LATEST_BOOKINGS}) AS b ON b.booking_id = r.booking_id
WHERE NOT is_deleted
"""

RELISTED_HOME_GROUPS = f"""
WITH RECURSIVE placed AS (FROM property_listings WHERE {HAS_POSITION}),
links(here, there) AS (
    SELECT a.property_id, b.property_id FROM placed AS a JOIN placed AS b USING (host_id)
    WHERE {METRES_APART} <= 50
    UNION
    SELECT a.property_id, b.property_id FROM placed AS a JOIN placed AS b USING (title)
    WHERE title <> '' AND {METRES_APART} <= 50
), reached(property_id, member) AS (
    SELECT property_id, property_id FROM property_listings
    UNION
    SELECT property_id, there FROM reached JOIN links ON here = member
)
SELECT property_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""

ADVICE_AFTER_CLEANING = changed_recommendations_sql(
    bookings=STAYS,
    reviews=f"""SELECT * REPLACE (if(rating BETWEEN 1 AND 5, rating, NULL) AS rating)
                FROM ({LATEST_REVIEWS})""",
    property_listings="""SELECT * REPLACE (nullif(lower(trim(property_type)), '') AS property_type,
                                           if(base_price > 0, base_price, NULL) AS base_price)
                         FROM property_listings""",
)

DELIVERY_LAG = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, * REPLACE (
    coalesce(new_records, 0) AS new_records, coalesce(late_new_records, 0) AS late_new_records)
FROM (
    SELECT received_at::DATE AS received_on,
           median(waited) AS median_minutes, quantile_cont(waited, 0.95) AS p95_minutes,
           max(waited) AS max_minutes, count(*) AS row_count,
           count(*) - count(waited) AS undated_rows,
           count(*) FILTER (received_at > updated_at + INTERVAL 72 HOUR) AS late_rows,
           count(*) FILTER (received_at > created_at + INTERVAL 72 HOUR) AS old_rows
    FROM (SELECT *, epoch(received_at - updated_at) / 60 AS waited FROM {table}) GROUP BY 1
) LEFT JOIN (
    SELECT arrived::DATE AS received_on, median(waited) AS median_first_minutes,
           quantile_cont(waited, 0.95) AS p95_first_minutes, max(waited) AS max_first_minutes,
           count(*) AS new_records, count(*) FILTER (waited > 72 * 60) AS late_new_records
    FROM (SELECT min(received_at) AS arrived,
                 min(epoch(received_at - created_at) / 60)
                     FILTER (received_at >= created_at) AS waited
          FROM {table} ANTI JOIN {snapshot} USING ({key}) GROUP BY {key})
    GROUP BY 1
) USING (received_on)
"""
    for table, snapshot, key in (
        ("booking_updates", "bookings", "booking_id"),
        ("review_updates", "reviews", "review_id"),
        ("listing_updates", "property_listings", "property_id"),
    )
)
