"""Small source tables for tests. All names, titles and review texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from stayflow.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def append_source_file(folder: str | Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a source table. Missing columns are filled with null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in schemas.TABLES[table].items()
    )
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Spark skips names with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / "_incoming")
    (path / "_incoming").rename(path / f"{uuid4().hex}.parquet")


def write_tables(folder: str | Path, **tables: Iterable[dict]) -> str:
    """Write all source tables; omitted tables are written empty."""
    for table in schemas.TABLES:
        append_source_file(folder, table, tables.get(table, []))
    return str(folder)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_golden_tables() -> dict[str, list[dict]]:
    def day(day_number: int) -> date:
        return date(2024, 3, 1) + timedelta(day_number - 1)

    return {
        "destinations": records(
            "destination_id destination country",
            (1, "Lisbon", "Portugal"),
            (2, "Kyoto", "Japan"),
        ),
        "property_listings": records(
            "property_id destination_id property_type base_price",
            (1, 1, "villa", 100),
            (2, 1, "villa", 200),
            (3, 1, "villa", 300),
            (4, 1, "villa", 200),
            (5, 2, "cabin", 80),
            (6, 2, None, 90),
            (7, 99, "villa", 150),
            (8, 2, "loft", None),
        ),
        "bookings": records(
            "booking_id property_id check_in check_out total_amount status",
            (101, 1, day(1), day(4), 300, "confirmed"),
            (102, 1, day(10), day(12), 200, "cancelled"),
            (103, 1, day(20), day(21), 100, "confirmed"),
            (104, 1, day(32), day(34), None, "confirmed"),
            (105, 2, day(5), day(7), 400, "confirmed"),
            (106, 2, day(9), day(9), 50, "confirmed"),
            (107, 3, day(9), day(8), 50, "confirmed"),
            (108, 3, day(9), None, 50, "confirmed"),
            (109, 7, day(1), day(2), 150, "confirmed"),
            (110, 42, day(2), day(1), 50, "confirmed"),
        ),
        "reviews": records(
            "review_id property_id rating is_deleted",
            (201, 1, 5, False),
            (202, 1, 5, False),
            (203, 1, 1, True),
            (204, 2, 4, False),
            (205, 2, None, False),
            (206, 3, 3, False),
            (207, 4, 2, None),
            (208, 42, 5, False),
        ),
    }


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with low-cardinality columns, so ties and boundary cases are frequent."""
    return _MessyRowGenerator(seed).tables()


class _MessyRowGenerator:
    TEXTS = ("", " ", "Nook", "nook", "Nook ", "café", "café", "～", "\U0001f3d6")
    COMMENTS = (
        *TEXTS,
        "The bed was great. Our host was rude.",
        "THE BED WAS GREAT.",
        "a\tb\nc",
    )
    STATUSES = (
        "completed",
        "completed",
        "confirmed",
        "pending",
        "cancelled",
        "Cancelled",
        "",
    )
    # Covers the antimeridian, near the pole, the (0, 0) "unknown" placeholder and out of range.
    CENTRES = ((-16.8, 180.0), (-16.8, 180.0), (89.9995, 10.0), (0.0, 0.0), (95.0, 3.0))

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        bookings = [self.booking(self.random.randint(1, 260)) for _ in range(420)]
        reviews = [
            self.review(self.random.randint(1, 330), bookings) for _ in range(480)
        ]
        listings = [self.listing(property_id) for property_id in range(-2, 118)]
        return {
            "destinations": records(
                "destination_id destination country state_or_province",
                (1, "Brook", "Arland", "North"),
                (2, "Brook", "Arland", None),
                (3, "Brook", None, None),
                (4, None, "Belia", "South"),
                (5, "Nowhere", "Belia", None),
            ),
            "property_listings": listings,
            "bookings": self.with_copies(bookings),
            "reviews": self.with_copies(reviews),
            "listing_updates": self.updates(
                listings, lambda: self.listing(self.listing_id())
            ),
            "booking_updates": self.updates(
                bookings, lambda: self.booking(self.random.randint(200, 330))
            ),
            "review_updates": self.updates(
                reviews, lambda: self.review(self.random.randint(250, 400), bookings)
            ),
        }

    def listing_id(self) -> int:
        return self.pick((1, self.random.randint(2, 20), self.random.randint(2, 130)))

    def moment(self) -> datetime:
        day = self.pick(
            (date(2024, 3, 31), date(2024, 6, 30), date(2024, 7, 1), date(2025, 4, 1))
        )
        return datetime(
            day.year, day.month, day.day, self.pick((0, 2, 23)), self.pick((0, 30))
        )

    def money(self) -> Decimal:
        common_amount = Decimal(
            self.pick(("-1.01", "0", "85", "100", "100.01", "115", "9000"))
        )
        return self.pick(
            (common_amount, Decimal(self.random.randint(5000, 20000)) / 100)
        )

    def listing(self, property_id: int) -> dict:
        latitude, longitude = self.pick(self.CENTRES)
        longitude += self.random.randint(-3, 3) * 0.00031
        return self.with_nulls(
            property_id=property_id,
            host_id=self.random.randint(1, 9),
            destination_id=self.pick((1, 1, 1, 2, 3, 4, 99)),
            title=self.pick(self.TEXTS),
            description=self.pick(self.COMMENTS),
            base_price=self.money(),
            property_type=self.pick(("villa", "villa", "villa", "Villa", "cabin", "")),
            max_guests=self.random.randint(0, 4),
            bedrooms=self.random.randint(0, 2),
            bathrooms=1,
            property_latitude=latitude + self.random.randint(-1, 1) * 0.00037,
            property_longitude=longitude - 360 if longitude > 180 else longitude,
            created_at=self.moment(),
            updated_at=self.moment(),
        )

    def booking(self, booking_id: int) -> dict:
        check_in = self.moment().date() + timedelta(
            self.pick((-1, 0, 1, 6, 7, 30, 90, 365))
        )
        return self.with_nulls(
            booking_id=booking_id,
            user_id=self.pick(
                (1, self.random.randint(2, 40), self.random.randint(2, 40))
            ),
            property_id=self.listing_id(),
            check_in=check_in,
            check_out=check_in
            + timedelta(self.pick((-1, 0, 1, 1, 2, 3, 6, 7, 31, 400))),
            guests_count=self.random.randint(0, 4),
            total_amount=self.money(),
            status=self.pick(self.STATUSES),
            created_at=self.moment(),
            updated_at=self.moment(),
        )

    def review(self, review_id: int, bookings: list[dict]) -> dict:
        booking = self.pick(bookings)
        check_out = booking["check_out"] or date(2024, 7, 1)
        delay = timedelta(
            self.pick((-1, 0, 1, 30, 31, 89, 90)), hours=self.pick((0, 23))
        )
        return self.with_nulls(
            review_id=review_id,
            booking_id=self.pick((*[booking["booking_id"]] * 7, 999)),
            property_id=self.pick((*[booking["property_id"]] * 4, self.listing_id())),
            user_id=self.pick((*[booking["user_id"]] * 4, 3)),
            rating=self.pick((-1, 0, 1, 2.5, 3.5, 4, 4.1, 4.35, 4.5, 5, 10)),
            comment=self.pick(self.COMMENTS),
            is_deleted=self.random.random() < 0.15,
            created_at=datetime(check_out.year, check_out.month, check_out.day) + delay,
            updated_at=self.moment(),
        )

    def updates(self, snapshot: list[dict], row_factory) -> list[dict]:
        rows = [*self.random.sample(snapshot, 40), *(row_factory() for _ in range(160))]
        delays = [timedelta(hours=hours) for hours in (-1, 0, 5, 72, 72.001)]
        return self.with_copies(
            [
                {
                    **row,
                    "received_at": (row["created_at"] or self.moment())
                    + self.pick(delays),
                }
                for row in rows
            ]
        )

    def with_nulls(self, **row) -> dict:
        return row | {
            name: None for name in list(row)[1:] if self.random.random() <= 0.08
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates
