"""DuckDB reference queries for cross-checking the medallion tables, excluding audit columns."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio of integers to the nearest integer, half away from zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({num}) * ((2 * abs({num}) + {denom}) // (2 * {denom})))::BIGINT"


def cents_to_dollars(cents: str) -> str:
    """Return SQL that converts integer cents to a decimal dollar amount."""
    return f"(({cents})::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"


def override_sources(query: str, **tables: str) -> str:
    """Return SQL that runs ``query`` with the named source tables replaced by subqueries."""
    override_ctes = ", ".join(
        f"other_{name} AS ({subquery})" for name, subquery in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM other_{name})" for name in tables)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


BRONZE_BOOKINGS = "SELECT * FROM bookings"
BRONZE_PROPERTIES = "SELECT * FROM property_listings"
BRONZE_REVIEWS = "SELECT * FROM reviews"

SILVER_BOOKINGS = """
SELECT booking_id, user_id, property_id, check_in, check_out,
       (check_out - check_in)::INT AS nights_stayed, guests_count, total_amount, status,
       bookings.created_at, updated_at, property_type, destination_id, base_price
FROM bookings JOIN property_listings USING (property_id)
WHERE check_in < check_out
"""

SILVER_PROPERTIES = (
    "SELECT * FROM property_listings JOIN destinations USING (destination_id)"
)

LISTING_ACTIVITY = f"""
SELECT listing.*, booked.*, reviewed.*,
       (true_revenue * greatest(live_review_rows, 1))::DECIMAL(38, 2) AS total_revenue
FROM ({SILVER_PROPERTIES}) AS listing,
LATERAL (SELECT count(DISTINCT booking_id) AS booking_count,
                coalesce(sum(total_amount), 0) AS true_revenue
         FROM bookings
         WHERE bookings.property_id = listing.property_id AND check_in < check_out) AS booked,
LATERAL (SELECT count(DISTINCT review_id) AS review_count, count(*) AS live_review_rows,
                {rounded_ratio("sum(rating::DECIMAL(18, 6)) * 1000000", "count(rating) * 10000")}
                    / 100 AS avg_review_rating
         FROM reviews
         WHERE reviews.property_id = listing.property_id AND NOT is_deleted) AS reviewed
"""

_DESCRIPTION = """property_id, title, property_type, destination, country, state_or_province,
       bedrooms, bathrooms, max_guests"""

PROPERTY_PERFORMANCE = f"""
SELECT {_DESCRIPTION}, base_price AS avg_base_price,
       booking_count, total_revenue, avg_review_rating, review_count
FROM ({LISTING_ACTIVITY})
"""

# Unclamped demand and rating premium scores in thousandths, plus segment prices in cents.
RAW_SCORES = f"""
WITH listing AS (
    SELECT *, round(avg_review_rating * 100)::HUGEINT AS stars
    FROM ({LISTING_ACTIVITY}) WHERE property_type IS NOT NULL
), among_peers AS (
    SELECT *, count(*) OVER peers AS peer_count, sum(booking_count) OVER peers AS peer_bookings,
           count(stars) OVER peers AS rated, sum(stars) OVER peers AS peer_stars,
           count(base_price) OVER peers AS priced,
           (sum(base_price) OVER peers * 100)::HUGEINT AS peer_cents,
           quantile_cont(base_price::DECIMAL(20, 4), [0.25, 0.75]) OVER peers AS quartiles
    FROM listing WINDOW peers AS (PARTITION BY destination_id, property_type)
)
SELECT *, base_price AS actual_price,
       coalesce({rounded_ratio("1000 * booking_count * peer_count", "peer_bookings")}, 1000)
           AS raw_demand,
       coalesce({rounded_ratio("1000 * (stars * rated - peer_stars)", "greatest(peer_stars, 0)")},
                0) AS raw_premium
FROM among_peers
"""


def priced(
    scores_query: str, min_premium: int = -100, demand_percent: int = 15, band: int = 15
) -> str:
    """Return SQL that adds clamped scores, the recommended price and its label to raw scores."""
    cents = rounded_ratio(
        f"peer_cents * (100000 + {demand_percent} * (demand - 1000)) * (10000 + premium)",
        "priced::HUGEINT * 100000 * 10000",
    )
    return f"""
SELECT *, least(3000, greatest(100, raw_demand)) AS demand,
       least(200, greatest({min_premium}, raw_premium)) AS premium,
       {cents_to_dollars(cents)} AS proposal,
       CASE WHEN 100 * actual_price < (100 - {band}) * proposal THEN 'UNDERPRICED'
            WHEN 100 * actual_price > (100 + {band}) * proposal THEN 'OVERPRICED'
            ELSE 'OPTIMALLY PRICED' END AS label
FROM ({scores_query})
"""


PRICING_RECOMMENDATIONS = priced(RAW_SCORES)

PRICE_PREDICTION = f"""
SELECT {_DESCRIPTION}, actual_price, booking_count, avg_review_rating, review_count,
       {cents_to_dollars(rounded_ratio("peer_cents", "priced"))} AS benchmark_avg_price,
       round(quartiles[1], 2)::DECIMAL(18, 2) AS benchmark_p25_price,
       round(quartiles[2], 2)::DECIMAL(18, 2) AS benchmark_p75_price,
       peer_count AS properties_in_segment,
       demand / 1000 AS demand_index, premium / 1000 AS rating_premium_factor,
       proposal AS predicted_optimal_price, label AS pricing_recommendation
FROM ({PRICING_RECOMMENDATIONS})
"""
