"""DuckDB reference queries for cross-checking report and dashboard results."""

from stayflow.layers.sql import (
    LISTING_ACTIVITY,
    PRICE_PREDICTION,
    PRICING_RECOMMENDATIONS,
    PROPERTY_PERFORMANCE,
    cents_to_dollars,
    rounded_ratio,
)


def _mean_money(amount: str) -> str:
    return cents_to_dollars(rounded_ratio(f"sum({amount}) * 100", f"count({amount})"))


_GROUP_METRICS = f"""count(*) AS num_properties, sum(booking_count)::BIGINT AS total_bookings,
       sum(total_revenue) AS total_revenue,
       {rounded_ratio("sum(round(avg_review_rating * 100))", "count(avg_review_rating)")} / 100
           AS avg_rating"""

TOP_PROPERTIES_BY_REVENUE = f"""
SELECT property_id, title, property_type, destination, country, booking_count, total_revenue,
       avg_review_rating, avg_base_price
FROM ({PROPERTY_PERFORMANCE}) ORDER BY total_revenue DESC, property_id LIMIT 20
"""

PROPERTY_TYPE_SUMMARY = f"""
SELECT property_type, {_GROUP_METRICS}, {_mean_money("avg_base_price")} AS avg_price
FROM ({PROPERTY_PERFORMANCE}) GROUP BY 1 ORDER BY 4 DESC, 1 NULLS LAST
"""

TOP_DESTINATIONS = f"""
SELECT destination, country, {_GROUP_METRICS}
FROM ({PROPERTY_PERFORMANCE}) GROUP BY 1, 2 ORDER BY 4 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 15
"""

RECOMMENDATION_DISTRIBUTION = f"""
SELECT label AS pricing_recommendation, count(*) AS property_count,
       {_mean_money("actual_price")} AS avg_actual_price,
       {_mean_money("proposal")} AS avg_predicted_price,
       {_mean_money("proposal - actual_price")} AS avg_price_gap
FROM ({PRICING_RECOMMENDATIONS}) GROUP BY 1 ORDER BY 2 DESC, 1
"""

HIGH_DEMAND_PROPERTIES = f"""
SELECT property_id, title, property_type, destination, actual_price, predicted_optimal_price,
       demand_index, avg_review_rating, pricing_recommendation
FROM ({PRICE_PREDICTION}) WHERE demand_index > 1.5 ORDER BY 7 DESC, 1 LIMIT 25
"""

TOTAL_REVENUE = (
    f"SELECT sum(total_revenue) AS total_revenue FROM ({PROPERTY_PERFORMANCE})"
)
PROPERTY_COUNT = f"SELECT count(*) AS property_count FROM ({PROPERTY_PERFORMANCE})"
AVERAGE_RATING = (
    f"SELECT avg(avg_review_rating) AS average_rating FROM ({PROPERTY_PERFORMANCE})"
)

REVENUE_BY_TYPE = f"""
SELECT property_type, sum(total_revenue) AS total_revenue
FROM ({PROPERTY_PERFORMANCE}) GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

PROPERTY_REVENUE_TABLE = f"""
SELECT title, property_type, country, total_revenue, booking_count, avg_review_rating
FROM ({PROPERTY_PERFORMANCE})
"""

FILTER_TOTALS = f"""
SELECT grouping(property_type) = 1 AS all_types, grouping(country) = 1 AS all_countries,
       property_type, country, count(DISTINCT property_id) AS property_count,
       sum(total_revenue) AS total_revenue, avg(avg_review_rating) AS average_rating
FROM ({PROPERTY_PERFORMANCE}) GROUP BY CUBE (property_type, country) HAVING count(*) > 0
"""

REPORT_INDEX = f"""
SELECT 'top_properties_by_revenue' AS report_name,
       row_number() OVER (ORDER BY total_revenue DESC, property_id)::INT AS row_no,
       property_id, NULL::VARCHAR AS group_name, total_revenue::DOUBLE AS sort_value
FROM ({TOP_PROPERTIES_BY_REVENUE})
UNION ALL
SELECT 'property_type_summary', row_number() OVER (ORDER BY total_revenue DESC, property_type)::INT,
       NULL, property_type, total_revenue::DOUBLE
FROM ({PROPERTY_TYPE_SUMMARY})
UNION ALL
SELECT 'top_destinations',
       row_number() OVER (ORDER BY total_bookings DESC, destination, country)::INT,
       NULL, destination, total_bookings::DOUBLE
FROM ({TOP_DESTINATIONS})
UNION ALL
SELECT 'recommendation_distribution',
       row_number() OVER (ORDER BY property_count DESC, pricing_recommendation)::INT,
       NULL, pricing_recommendation, property_count::DOUBLE
FROM ({RECOMMENDATION_DISTRIBUTION})
UNION ALL
SELECT 'high_demand_properties', row_number() OVER (ORDER BY demand_index DESC, property_id)::INT,
       property_id, NULL, demand_index
FROM ({HIGH_DEMAND_PROPERTIES})
"""

_REPORT_SPECS = (
    ("top_properties_by_revenue", TOP_PROPERTIES_BY_REVENUE, 9, "total_revenue"),
    ("property_type_summary", PROPERTY_TYPE_SUMMARY, 6, "total_revenue"),
    ("top_destinations", TOP_DESTINATIONS, 6, "total_revenue"),
    ("recommendation_distribution", RECOMMENDATION_DISTRIBUTION, 5, "property_count"),
    ("high_demand_properties", HIGH_DEMAND_PROPERTIES, 9, "predicted_optimal_price"),
    ("kpi_total_revenue", TOTAL_REVENUE, 1, "total_revenue"),
    ("kpi_property_count", PROPERTY_COUNT, 1, "property_count"),
    ("kpi_average_rating", AVERAGE_RATING, 1, "average_rating"),
    ("revenue_by_type", REVENUE_BY_TYPE, 2, "total_revenue"),
    ("property_revenue_table", PROPERTY_REVENUE_TABLE, 6, "total_revenue"),
)

ANSWER_RECEIPTS = " UNION ALL ".join(f"""
SELECT '{name}' AS report_name,
       if(report_name IN ('recommendation_distribution', 'high_demand_properties'),
          'gold_price_prediction', 'gold_property_performance') AS source_table,
       count(*) AS row_count, {column_count} AS column_count, sum({metric_col})::DOUBLE AS figure_total
FROM ({query})
""" for name, query, column_count, metric_col in _REPORT_SPECS)

DASHBOARD_SUMMARY = f"""
WITH chart AS ({REVENUE_BY_TYPE}),
first_bar AS (FROM chart ORDER BY total_revenue DESC, property_type NULLS LAST LIMIT 1)
SELECT sum(total_revenue) AS total_revenue, count(DISTINCT property_id) AS property_count,
       avg(avg_review_rating) AS average_rating, (SELECT count(*) FROM chart) AS chart_rows,
       (SELECT property_type FROM first_bar) AS top_type,
       (SELECT first_bar.total_revenue FROM first_bar) AS top_type_revenue, count(*) AS table_rows
FROM ({PROPERTY_PERFORMANCE})
"""

EXACT_PERFORMANCE = f"""
SELECT performance.* REPLACE (activity.true_revenue AS total_revenue)
FROM ({PROPERTY_PERFORMANCE}) AS performance
JOIN ({LISTING_ACTIVITY}) AS activity ON activity.property_id = performance.property_id
"""

REVENUE_OVERSTATEMENT = f"""
SELECT property_id, true_revenue, live_review_rows, total_revenue AS reported_revenue,
       total_revenue - true_revenue AS overstated_by
FROM ({LISTING_ACTIVITY})
"""

TOP_EARNERS_PER_DESTINATION = f"""
SELECT destination_id,
       row_number() OVER (place ORDER BY true_revenue DESC, property_id)::INT AS revenue_rank,
       property_id, title, true_revenue AS revenue,
       true_revenue::DOUBLE / nullif(sum(true_revenue) OVER place, 0)::DOUBLE AS revenue_share
FROM ({LISTING_ACTIVITY})
WINDOW place AS (PARTITION BY destination_id)
QUALIFY revenue_rank <= 20
"""

REVENUE_CONCENTRATION = f"""
SELECT property_id, true_revenue AS revenue, rank() OVER richest AS revenue_rank,
       sum(true_revenue) OVER richest AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(true_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM ({LISTING_ACTIVITY})
WINDOW richest AS (ORDER BY true_revenue DESC)
"""

HOST_PORTFOLIOS = f"""
SELECT host_id, count(*) AS property_count, count(DISTINCT destination_id) AS destination_count,
       sum(booking_count)::BIGINT AS total_bookings, avg(avg_review_rating) AS avg_rating,
       count(*) FILTER (label = 'UNDERPRICED') AS underpriced_count,
       count(*) FILTER (label = 'OVERPRICED') AS overpriced_count,
       first(property_id ORDER BY proposal - base_price DESC, property_id)
           FILTER (label = 'UNDERPRICED') AS most_underpriced_id
FROM ({LISTING_ACTIVITY})
LEFT JOIN (SELECT property_id, proposal, label FROM ({PRICING_RECOMMENDATIONS})) USING (property_id)
WHERE host_id IS NOT NULL GROUP BY host_id
"""
