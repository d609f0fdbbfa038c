"""Raw table schemas, as ordered mappings of column name to Spark type."""

from __future__ import annotations

BOOKINGS = {
    "booking_id": "bigint",
    "user_id": "bigint",
    "property_id": "bigint",
    "check_in": "date",
    "check_out": "date",
    "guests_count": "int",
    "total_amount": "decimal(18,2)",
    "status": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

LISTINGS = {
    "property_id": "bigint",
    "host_id": "bigint",
    "destination_id": "bigint",
    "title": "string",
    "description": "string",
    "base_price": "decimal(18,2)",
    "property_type": "string",
    "max_guests": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "property_latitude": "double",
    "property_longitude": "double",
    "created_at": "timestamp_ntz",
}

REVIEWS = {
    "review_id": "bigint",
    "booking_id": "bigint",
    "property_id": "bigint",
    "user_id": "bigint",
    "rating": "double",
    "comment": "string",
    "is_deleted": "boolean",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

DESTINATIONS = {
    "destination_id": "bigint",
    "destination": "string",
    "country": "string",
    "state_or_province": "string",
    "state_or_province_code": "string",
}

SNAPSHOTS = {
    "bookings": BOOKINGS,
    "property_listings": LISTINGS,
    "reviews": REVIEWS,
    "destinations": DESTINATIONS,
}

# Each update holds the full new version of a record, followed by its arrival timestamp.
UPDATES = {
    "booking_updates": {**BOOKINGS, "received_at": "timestamp_ntz"},
    "listing_updates": {
        **LISTINGS,
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "review_updates": {**REVIEWS, "received_at": "timestamp_ntz"},
}

TABLES = {**SNAPSHOTS, **UPDATES}


def ddl(table: str) -> str:
    """Return the schema of a raw table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )
