"""DuckDB SQL for cross-checking the control totals of a refresh."""

from stayflow.layers import sql as layers

_CONTROL_TOTAL_SPECS = (
    ("bronze_bookings", layers.BRONZE_BOOKINGS, "booking_id", "total_amount"),
    ("bronze_properties", layers.BRONZE_PROPERTIES, "property_id", "base_price"),
    ("bronze_reviews", layers.BRONZE_REVIEWS, "review_id", "NULL::DECIMAL(18, 2)"),
    ("silver_bookings", layers.SILVER_BOOKINGS, "booking_id", "total_amount"),
    ("silver_properties", layers.SILVER_PROPERTIES, "property_id", "base_price"),
    (
        "gold_property_performance",
        layers.PROPERTY_PERFORMANCE,
        "property_id",
        "total_revenue",
    ),
    (
        "gold_price_prediction",
        layers.PRICE_PREDICTION,
        "property_id",
        "predicted_optimal_price",
    ),
)

CONTROL_TOTALS = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, split_part('{name}', '_', 1) AS layer, count(*) AS row_count,
       count(DISTINCT {id_col}) AS id_count, sum({money_expr})::DECIMAL(38, 2) AS money_total
FROM ({query})
""" for name, query, id_col, money_expr in _CONTROL_TOTAL_SPECS)
