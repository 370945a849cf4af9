"""Synthetic test tables small enough to calculate every report's expected result by hand."""

from tallyworks.sources import schemas
from tests.support import records

WEB = "Online Shop"
APP = "Phone App"
NORTH = "North Arc"

_SHOP = {
    schemas.SHOP_CUSTOMERS: records(
        "customer_id country region segment",
        ("A", "X", NORTH, "Retail"),
        ("B", "Y", "South", "Trade"),
        ("C", "X", NORTH, "Trade"),
        ("D", "far " * 17, "South", "Trade"),
    ),
    schemas.SHOP_PRODUCTS: records(
        "product_id product_name category unit_cost unit_price",
        ("P1", "Lamp", "Home", 6, 10),
        ("P2", "Lamp", "Home", 15, 20),
        ("P3", "Ball", "Sport", 2, 5),
        ("P4", "Bat", "Sport", 10, 35),
    ),
    schemas.SHOP_ORDERS: records(
        "order_id order_date customer_id channel status",
        *[("O1", "2024-11-01", "A", WEB, "Completed")] * 3,
        ("O2", "2024-11-02", "B", APP, "Returned"),
        ("O3", "2024-12-10", "A", APP, "Completed"),
        ("O4", "2025-10-31", "C", WEB, "Cancelled"),
        ("O5", "2025-11-01", "A", WEB, "Completed"),
        *[("O6", "2025-11-01", None, WEB, "Completed")] * 2,
        ("O7", "2025-11-03", "C", WEB, "Completed"),
    ),
    schemas.ORDER_ITEMS: records(
        "order_id product_id quantity gross_revenue cost gross_profit",
        ("O1", "P1", 4, 40, 24, 16),
        ("O1", "P2", 3, 60, 45, 15),
        ("O2", "P3", 10, 50, 20, 30),
        ("O2", "P1", 1, 10, 6, 4),
        ("O3", "P3", 8, 40, 16, 24),
        ("O4", "P2", 5, 100, 75, 25),
        ("O5", "P1", 2, 24, 14, 10),
        ("O5", "P2", 2, 36, 30, 6),
        ("O6", "P1", 2, 25, 14, 11),
        ("O6", "gone", -1, -10, 0, -10),
        ("O8", "P1", 0, 7, 0, 7),
    ),
    schemas.DAILY_FUNNEL: records(
        "funnel_date channel sessions add_to_cart checkout purchases",
        ("2024-11-01", WEB, 100, 20, 10, 4),
        ("2025-11-01", WEB, 300, 60, 10, 6),
        ("2024-11-02", APP, 50, 0, 0, 0),
    ),
    schemas.ORDER_FILES: records(
        "content",
        "order_id,order_date,customer_id,channel,status\n"
        f"O5,2025-11-01,A,{WEB},Returned\n"
        f"O3,2024-12-10,A,{APP},Cancelled\n"
        f"O8,2025-11-05,B,{APP},Completed\n"
        f"O1,2024-11-31,A,{WEB},Cancelled\n",
    ),
}

_SUBSCRIPTIONS = {
    schemas.SUBSCRIBERS: records(
        "customer_id signup_date country acq_channel plan monthly_price",
        ("A", "2024-01-31", "AA", "ads", "Solo", 10),
        ("B", "2024-01-05", "AA", "seo", "Team", 30),
        ("C", "2024-01-20", "BB", "ads", "Solo", 10),
        ("D", "2024-02-10", "Far Far Away", "ads", "Solo", 10),
    ),
    schemas.PAYMENTS: records(
        "customer_id transaction_date plan amount",
        ("A", "2024-01-31", "Solo", 10),
        ("A", "2024-02-29", "Team", 30),
        ("A", "2024-03-31", "Team", 30),
        ("A", "2024-05-31", "Solo", 10),
        ("B", "2024-01-05", "Team", 30),
        ("B", "2024-01-06", "Team", 30),
        ("B", "2024-01-07", "Team", -20),
        ("B", "2024-02-05", "Team", 30),
        ("B", "2024-02-06", "Team", 5),
        ("D", "2024-02-10", "Solo", 10),
        ("D", "2024-05-10", "Solo", 15),
        ("X", "2024-03-15", "Solo", 20),
        (None, "2024-05-01", "Solo", 3),
    ),
    schemas.ACQUISITION_SPEND: records(
        "acq_channel amount", ("ads", 50), ("ads", -10), ("seo", 100), (None, 9)
    ),
}

_ROUTES = records(
    "shipment_id warehouse_id region carrier product_line shipping_cost status",
    ("S1", "W1", "South", "DHL", "Box", 10, "On-time"),
    ("S2", "W1", "South", "DHL", "Box", 20, "Late"),
    ("S3", "W1", "South", "UPS", "Tube", 6, "Failed"),
    ("S4", "W2", "North", "UPS", "Box", 4, "On-time"),
)
_TIMES = records(
    "order_date ship_date delivery_date processing_days transit_days total_days",
    ("2024-01-01", "2024-01-02", "2024-01-05", 1, 3, 4),
    ("2024-01-01", "2024-01-04", "2024-01-09", 3, 5, 8),
    ("2024-01-02", "2024-01-04", None, 2.5, 9.5, 12),
    ("2024-01-01", "2024-01-02", "2024-01-04", 1.5, 2.5, 4),
)
_SHIPMENTS = [route | times for route, times in zip(_ROUTES, _TIMES)]


def _make_feed_row(shipment_id: str, like: int = 0, **overrides) -> dict:
    feed_fields = {"shipment_id": shipment_id, "load_timestamp": "2024-01-02"}
    return _SHIPMENTS[like] | feed_fields | overrides


_FULFILMENT = {
    schemas.WAREHOUSES: [
        {"warehouse_id": "W1", "warehouse_city": "Ulm", "processing_sla_days": 1}
    ],
    schemas.SHIPMENTS: _SHIPMENTS,
    schemas.SHIPMENTS_RAW: [
        _make_feed_row("S1"),
        _make_feed_row(
            "S2",
            like=1,
            shipping_cost=25,
            status="On-time",
            load_timestamp="2024-01-04",
        ),
        _make_feed_row("S5", shipping_cost=-1),
        _make_feed_row("S5", load_timestamp="2024-01-04"),
        _make_feed_row("S6", warehouse_city=None, carrier=None),
        _make_feed_row("S7", carrier="dhl", total_days=31),
        _make_feed_row("S8", delivery_date="2023-12-31"),
        _make_feed_row(
            "S9", delivery_date=None, status="Failed", load_timestamp="2024-01-03"
        ),
    ],
}

TABLES = _SHOP | _SUBSCRIPTIONS | _FULFILMENT
