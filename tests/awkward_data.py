"""Small random tables covering edge cases: ties, nulls, gaps, orphan keys and zero divisors.

All values are synthetic, and the malformed strings are intentional.
"""

import datetime as dt
import random
from collections.abc import Mapping

from tallyworks.sources import schemas
from tallyworks.sources.schemas import CARRIERS, TableSpec

_IDS = (
    *("a", "A", "a ", "", "x" * 17),
    # These two render identically but use different Unicode normalization forms.
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    # These two sort differently by code point than by UTF-16 code unit.
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
)
_LABELS = (
    "North",
    "north",
    "North ",
    "",
    'say "hi", twice',
    "two\r\nlines",
    "ß" * 32,
    "y" * 65,
)
_AMOUNTS = ("0", "0.01", "-0.01", "10", "10", "-10", "10.05", "33.33", "250")
_DURATIONS = (
    "0",
    "0.01",
    "-0.50",
    "1",
    "1",
    "2.25",
    "3.50",
    "6.99",
    "7",
    "30",
    "30.01",
)
_DAYS = (
    *(
        "2023-01-31",
        "2023-02-28",
        "2023-03-12",
        "2023-10-30",
        "2023-11-01",
        "2023-11-05",
    ),
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-03-10",
        "2024-04-30",
    ),
    *(
        "2024-05-01",
        "2024-07-15",
        "2024-10-01",
        "2024-10-02",
        "2024-10-28",
        "2024-11-01",
    ),
    *("2024-11-03", "2024-12-31"),
)


def generate_edge_case_tables(seed: int, size: int) -> Mapping[TableSpec, list[dict]]:
    """Generate all input tables, with about ``size`` rows in each fact table."""
    rng = random.Random(seed)
    customer_ids = [*_IDS, *(f"C{i}" for i in range(size // 5))]
    return (
        _generate_shop_tables(rng, size, customer_ids)
        | _generate_subscription_tables(rng, size, customer_ids)
        | _generate_fulfilment_tables(rng, size)
    )


def _generate_random_row(rng: random.Random, **choices) -> dict:
    return {name: rng.choice(options) for name, options in choices.items()}


def _generate_shop_tables(
    rng: random.Random, size: int, customer_ids: list[str]
) -> dict:
    product_ids = [*_IDS, *(f"P{i}" for i in range(8))]
    statuses = ("Completed",) * 5 + ("Returned", "Cancelled", "cancelled", "Completed ")
    orders = [
        _generate_random_row(
            rng,
            order_id=[f"O{i}"],
            order_date=_DAYS,
            customer_id=[*customer_ids, None, "nobody"],
            channel=_LABELS[:4],
            status=statuses,
        )
        for i in range(size // 2)
    ]
    order_ids = [order["order_id"] for order in orders]
    counts = (0, 0, 1, 8, 160)
    return {
        schemas.SHOP_CUSTOMERS: [
            _generate_random_row(
                rng,
                customer_id=[customer_id],
                country=_LABELS,
                region=_LABELS[:4],
                segment=_LABELS[:7],
            )
            for customer_id in customer_ids
        ],
        schemas.SHOP_PRODUCTS: [
            _generate_random_row(
                rng, product_id=[product_id], product_name=_LABELS, category=_LABELS[:5]
            )
            | _generate_random_row(rng, unit_price=_AMOUNTS, unit_cost=_AMOUNTS)
            for product_id in product_ids
        ],
        schemas.SHOP_ORDERS: orders + orders[::7] + orders[::21],
        schemas.ORDER_ITEMS: [
            _generate_random_row(
                rng,
                order_id=[*order_ids, None, "lost"],
                product_id=[*product_ids, None, "gone"],
            )
            | _generate_random_row(
                rng,
                quantity=(-1, 0, 1, 3),
                gross_revenue=_AMOUNTS,
                gross_profit=_AMOUNTS,
            )
            for _ in range(size)
        ],
        schemas.DAILY_FUNNEL: [
            {"funnel_date": date, "channel": channel}
            | _generate_random_row(rng, sessions=counts if channel else [0])
            | _generate_random_row(rng, add_to_cart=counts if channel else [0])
            | _generate_random_row(rng, checkout=counts, purchases=counts)
            for date in (*_DAYS[::3], "2025-06-01")
            for channel in _LABELS[1:6]
        ],
    }


def _generate_subscription_tables(
    rng: random.Random, size: int, customer_ids: list[str]
) -> dict:
    plans = ("Solo", "solo", "Team", "")
    payments = [
        _generate_random_row(
            rng,
            customer_id=[*customer_ids[2:], None, "nobody"],
            transaction_date=_DAYS,
            plan=plans,
        )
        | _generate_random_row(
            rng, amount=_AMOUNTS, charge_type=("renewal", "renewal+extras", "refund")
        )
        for _ in range(size)
    ]
    # Add months, including the latest one, whose only payment has a null customer ID.
    payments += [
        {"customer_id": None, "transaction_date": d}
        for d in ("2024-06-09", "2025-01-20")
    ]
    return {
        schemas.SUBSCRIBERS: [
            _generate_random_row(
                rng,
                customer_id=[customer_id],
                signup_date=_DAYS,
                country=_LABELS[:5],
                plan=plans,
            )
            | _generate_random_row(rng, acq_channel=_LABELS[:4], monthly_price=_AMOUNTS)
            for customer_id in customer_ids
        ],
        schemas.PAYMENTS: payments,
        schemas.ACQUISITION_SPEND: [
            {"acq_channel": channel} for channel in (*_LABELS[2:5], None)
        ],
    }


def _generate_fulfilment_tables(rng: random.Random, size: int) -> dict:
    def generate_shipment(shipment_id: str | None) -> dict:
        ordered_at = dt.datetime.fromisoformat(rng.choice(_DAYS))
        shipped_at = ordered_at + dt.timedelta(hours=rng.choice((0, 2.5, 24, 30, 54)))
        lead_time = dt.timedelta(
            days=rng.choice((-1, 0, 3, 7, 7)), microseconds=rng.choice((-1, 0, 1))
        )
        return _generate_random_row(
            rng,
            shipment_id=[shipment_id],
            order_id=_IDS,
            order_date=[ordered_at.date()],
            ship_date=[shipped_at],
            delivery_date=[ordered_at + lead_time] * 5 + [None],
            warehouse_id=("W1", "W1", "W2", "w1", "W9"),
            warehouse_city=_LABELS,
            region=_LABELS[:4],
            carrier=(*CARRIERS, *CARRIERS, "dhl", ""),
            product_line=_LABELS[:3],
            processing_days=_DURATIONS,
            transit_days=_DURATIONS,
            total_days=_DURATIONS,
            shipping_cost=_AMOUNTS,
            status=("On-time", "On-time", "On-time", "Late", "Failed", "late"),
            load_timestamp=[
                shipped_at + dt.timedelta(days=1, microseconds=lag)
                for lag in (-1, 0, 1)
            ],
        )

    def to_curated_row(row: dict) -> dict:
        return row | {
            name: row[name] and row[name].date()
            for name in schemas.FEED_TIMESTAMP_COLUMNS
        }

    def inject_nulls(row: dict) -> dict:
        return row | {
            name: None for name in schemas.SHIPMENTS.columns if rng.random() < 0.03
        }

    shipments = [generate_shipment(f"S{i}") for i in range(size // 2)]
    shipment_ids = [None, "", *(f"S{i}" for i in range(size))]
    feed = [
        *shipments[::2],
        *(generate_shipment(rng.choice(shipment_ids)) for _ in range(size)),
    ]
    ingest_seqs = rng.sample(range(10 * len(feed)), len(feed))
    return {
        schemas.WAREHOUSES: [
            {"warehouse_id": warehouse_id, "processing_sla_days": sla_days}
            for warehouse_id, sla_days in [("W1", 1), ("W2", 3), ("W3", 2)]
        ],
        schemas.SHIPMENTS: [to_curated_row(row) for row in shipments],
        schemas.SHIPMENTS_RAW: [
            inject_nulls(row) | {"ingest_seq": seq}
            for row, seq in zip(feed, ingest_seqs)
        ],
    }
