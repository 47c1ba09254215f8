"""Schema definitions for the exports that the studies read."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """The name, schema and CSV parsing options of an export.

    ``optional`` columns may be missing from a file, and ``required`` columns must be non-null.
    ``header_overrides`` maps raw headers to column names where snake-casing alone would be wrong.
    ``date_spellings`` lists date formats accepted in addition to ISO, such as 'dd.MM.yyyy HH:mm';
    date columns drop the time component.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    header_overrides: Mapping[str, str] = field(default_factory=dict)
    date_spellings: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def require_columns(self, actual_columns: Collection[str], path: str) -> None:
        """Raise on missing non-optional columns, which Spark would silently read as all null."""
        missing = [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]
        if missing:
            raise ValueError(f"{path} lacks the {self.name} columns {missing}")

    def with_columns(self, **column_types: DataType) -> "Table":
        """Return a copy with the given columns added or their types overridden."""
        return replace(
            self,
            schema=schema_of(
                **{f.name: f.dataType for f in self.schema} | column_types
            ),
        )


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


APP_SESSIONS = Table(
    "app_sessions",
    schema_of(
        user_id=TEXT,
        session_id=TEXT,
        session_date=DATE,
        session_start_ts=TIMESTAMP,
        install_date=DATE,
        registration_flag=INT,
        page_counter=INT,
        region=TEXT,
        device=TEXT,
        test_group=TEXT,
    ),
    optional=("test_group",),
    required=("user_id", "session_id", "session_date", "session_start_ts"),
)

TICKET_ORDERS = Table(
    "ticket_orders",
    schema_of(
        order_id=LONG,
        user_id=TEXT,
        created_dt_msk=DATE,
        created_ts_msk=TIMESTAMP,
        event_id=LONG,
        cinema_circuit=TEXT,
        age_limit=INT,
        currency_code=TEXT,
        device_type_canonical=TEXT,
        revenue=DOUBLE,
        service_name=TEXT,
        tickets_count=INT,
        total=DOUBLE,
    ),
    required=("order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id"),
)

TICKET_EVENTS = Table(
    "ticket_events",
    schema_of(
        event_id=LONG,
        event_name=TEXT,
        event_type_description=TEXT,
        event_type_main=TEXT,
        organizers=TEXT,
        region_name=TEXT,
        city_name=TEXT,
        venue_id=LONG,
        venue_name=TEXT,
        venue_address=TEXT,
    ),
    required=("event_id",),
)

# On date `data`, `nominal` units of currency `cdx` cost `curs` roubles.
EXCHANGE_RATES = Table(
    "exchange_rates",
    schema_of(data=DATE, nominal=INT, curs=DOUBLE, cdx=TEXT),
    required=("data", "nominal", "curs", "cdx"),
)

COMPANY_ROUNDS = Table(
    "company_rounds",
    schema_of(
        company_id=LONG,
        name=TEXT,
        category_code=TEXT,
        status=TEXT,
        founded_at=TEXT,
        closed_at=TEXT,
        domain=TEXT,
        network_username=TEXT,
        country_code=TEXT,
        investment_rounds=INT,
        funding_rounds=INT,
        funding_total=DOUBLE,
        milestones=INT,
        funding_round_id=LONG,
        round_company_id=LONG,
        funded_at=TEXT,
        funding_round_type=TEXT,
        raised_amount=DOUBLE,
        pre_money_valuation=DOUBLE,
        participants=INT,
        is_first_round=INT,
        is_last_round=INT,
    ),
    # The two company id headers differ only in case; the lower-case one belongs to the round.
    header_overrides={"company  id": "round_company_id"},
)

ACQUISITIONS = Table(
    "acquisitions",
    schema_of(
        id=LONG,
        acquiring_company_id=LONG,
        acquired_company_id=LONG,
        term_code=TEXT,
        price_amount=DOUBLE,
        acquired_at=TEXT,
    ),
    required=("id",),
)

PEOPLE = Table(
    "people",
    schema_of(
        id=LONG, first_name=TEXT, last_name=TEXT, company_id=LONG, network_username=TEXT
    ),
    required=("id",),
)

EDUCATION = Table(
    "education",
    schema_of(
        id=LONG,
        person_id=LONG,
        instituition=TEXT,
        graduated_at=TEXT,
        object_id=TEXT,
        degree_type=TEXT,
        subject=TEXT,
    ),
    # The degree columns may be delivered as a separate export.
    optional=("object_id", "degree_type", "subject"),
    required=("id",),
)

DEGREES = Table(
    "degrees", schema_of(id=LONG, object_id=TEXT, degree_type=TEXT, subject=TEXT)
)

FUNDS = Table(
    "funds",
    schema_of(
        id=LONG,
        name=TEXT,
        category_code=TEXT,
        founded_at=TEXT,
        domain=TEXT,
        network_username=TEXT,
        country_code=TEXT,
        investment_rounds=INT,
        invested_companies=INT,
        milestones=INT,
    ),
)

VENUES = Table(
    "venues",
    schema_of(
        id=TEXT,
        name=TEXT,
        category=TEXT,
        address=TEXT,
        district=TEXT,
        hours=TEXT,
        rating=DOUBLE,
        chain=INT,
        seats=DOUBLE,
    ),
    required=("id",),
)

VENUE_PRICES = Table("venue_prices", schema_of(id=TEXT, price=TEXT, avg_bill=TEXT))

GAMES = Table(
    "games",
    schema_of(
        name=TEXT,
        platform=TEXT,
        year_of_release=DOUBLE,
        genre=TEXT,
        na_sales=DOUBLE,
        eu_sales=TEXT,
        jp_sales=TEXT,
        other_sales=DOUBLE,
        critic_score=DOUBLE,
        user_score=TEXT,
        rating=TEXT,
    ),
)

READERS = Table(
    "readers",
    schema_of(row_no=LONG, puid=LONG, city=TEXT, hours=DOUBLE),
    required=("row_no", "puid"),
    # DataFrame libraries export the row index as an unnamed first column.
    header_overrides={"": "row_no"},
)

LISTINGS = Table(
    "listings",
    schema_of(
        listing_id=LONG,
        zone=TEXT,
        locality=TEXT,
        property_type=TEXT,
        rooms=INT,
        area=DOUBLE,
        price=DOUBLE,
        opened_on=DATE,
        closed_on=DATE,
    ),
    required=("listing_id",),
)

TALKS = Table(
    "talks",
    schema_of(
        talk_id=LONG,
        conference_id=LONG,
        held_on=DATE,
        speaker_id=LONG,
        speaker_name=TEXT,
        topic=TEXT,
        duration_seconds=INT,
        views=LONG,
        applause_count=INT,
        laughter_count=INT,
    ),
    required=("talk_id",),
)

SHOP_ORDERS = Table(
    "orders",
    schema_of(
        o_orderkey=LONG, o_custkey=LONG, o_totalprice=DOUBLE, o_orderdate=TIMESTAMP
    ),
)

# Order line items, orders, customers, their nations and regions, and parts.
SHOP_EXPORTS = (
    Table(
        "lineitem",
        schema_of(
            l_orderkey=LONG, l_partkey=LONG, l_extendedprice=DOUBLE, l_discount=DOUBLE
        ),
    ),
    SHOP_ORDERS,
    Table(
        "customer", schema_of(c_custkey=LONG, c_nationkey=INT), required=("c_custkey",)
    ),
    Table(
        "nation", schema_of(n_nationkey=INT, n_regionkey=INT), required=("n_nationkey",)
    ),
    Table("region", schema_of(r_regionkey=INT, r_name=TEXT), required=("r_regionkey",)),
    Table("part", schema_of(p_partkey=LONG, p_type=TEXT), required=("p_partkey",)),
)

EVENTS = Table(
    "events",
    schema_of(event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=TEXT),
    required=("event_id",),
)

PLAYERS = Table(
    "players", schema_of(player_id=LONG, race=TEXT), required=("player_id",)
)
PAYMENTS = Table("payments", schema_of(player_id=LONG))
PURCHASES = Table(
    "purchases",
    schema_of(purchase_id=LONG, player_id=LONG, amount=DOUBLE),
    required=("purchase_id",),
)
PURCHASE_ITEMS = Table("purchase_items", schema_of(purchase_id=LONG, item_id=LONG))

STUDY_INPUTS = (
    TICKET_ORDERS,
    TICKET_EVENTS,
    EXCHANGE_RATES,
    APP_SESSIONS,
    COMPANY_ROUNDS,
    ACQUISITIONS,
    PEOPLE,
    EDUCATION,
    VENUES,
    VENUE_PRICES,
    GAMES,
    READERS,
)
