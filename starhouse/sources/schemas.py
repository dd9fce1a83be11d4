"""Schemas for all entities exported by the source system."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DECIMAL = DecimalType


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


_AUDIT_COLUMNS = dict(last_edited_by=ID, valid_from=TIMESTAMP, valid_to=TIMESTAMP)
_ADDRESS_COLUMNS = dict(
    website_url=TEXT,
    delivery_address_line1=TEXT,
    delivery_address_line2=TEXT,
    delivery_postal_code=TEXT,
    delivery_location=TEXT,
    postal_address_line1=TEXT,
    postal_address_line2=TEXT,
    postal_postal_code=TEXT,
)

ORDERS = columns(
    order_id=ID,
    customer_id=ID,
    salesperson_person_id=ID,
    picked_by_person_id=ID,
    contact_person_id=ID,
    backorder_order_id=ID,
    order_date=DATE,
    expected_delivery_date=TIMESTAMP,
    customer_purchase_order_number=INT,
    is_undersupply_backordered=FLAG,
    comments=TEXT,
    delivery_instructions=TEXT,
    internal_comments=TEXT,
    picking_completed_when=TIMESTAMP,
    last_edited_by=ID,
    last_edited_when=TIMESTAMP,
)

ORDER_LINES = columns(
    order_line_id=ID,
    order_id=ID,
    stock_item_id=ID,
    package_type_id=ID,
    quantity=INT,
    unit_price=DECIMAL(6, 2),
    tax_rate=DECIMAL(5, 2),
    picked_quantity=INT,
    picking_completed_when=TIMESTAMP,
    last_edited_by=ID,
    last_edited_when=TIMESTAMP,
)

CUSTOMERS = columns(
    customer_id=ID,
    customer_name=TEXT,
    bill_to_customer_id=ID,
    customer_category_id=ID,
    buying_group_id=DECIMAL(4, 1),
    primary_contact_person_id=ID,
    alternate_contact_person_id=ID,
    delivery_method_id=ID,
    delivery_city_id=ID,
    postal_city_id=ID,
    credit_limit=DECIMAL(10, 2),
    account_opened_date=TIMESTAMP,
    standard_discount_percentage=DECIMAL(5, 2),
    is_statement_sent=FLAG,
    is_on_credit_hold=FLAG,
    payment_days=INT,
    phone_number=TEXT,
    fax_number=TEXT,
    delivery_run=TEXT,
    run_position=TEXT,
    **_ADDRESS_COLUMNS,
    **_AUDIT_COLUMNS,
)

SUPPLIERS = columns(
    supplier_id=ID,
    supplier_name=TEXT,
    supplier_category_id=ID,
    primary_contact_person_id=ID,
    alternate_contact_person_id=ID,
    delivery_method_id=ID,
    delivery_city_id=ID,
    postal_city_id=ID,
    supplier_reference=TEXT,
    bank_account_name=TEXT,
    bank_account_branch=TEXT,
    bank_account_code=TEXT,
    bank_account_number=TEXT,
    bank_international_code=TEXT,
    payment_days=INT,
    internal_comments=TEXT,
    phone_number=TEXT,
    fax_number=TEXT,
    **_ADDRESS_COLUMNS,
    **_AUDIT_COLUMNS,
)

STOCK_ITEMS = columns(
    stock_item_id=ID,
    stock_item_name=TEXT,
    supplier_id=ID,
    color_id=DECIMAL(4, 1),
    unit_package_id=ID,
    outer_package_id=ID,
    brand=TEXT,
    item_size=TEXT,
    lead_time_days=INT,
    quantity_per_outer=INT,
    is_chiller_stock=FLAG,
    barcode=TEXT,
    tax_rate=DECIMAL(5, 2),
    unit_price=DECIMAL(6, 2),
    recommended_retail_price=DECIMAL(6, 2),
    typical_weight_per_unit=DECIMAL(5, 2),
    marketing_comments=TEXT,
    internal_comments=TEXT,
    photo=TEXT,
    search_details=TEXT,
)

CITIES = columns(
    city_id=ID,
    city_name=TEXT,
    state_province_id=ID,
    city_location=TEXT,
    latest_recorded_population=DECIMAL(9, 1),
    **_AUDIT_COLUMNS,
)

STATE_PROVINCES = columns(
    state_province_id=ID,
    state_province_code=TEXT,
    state_province_name=TEXT,
    country_id=ID,
    sales_territory=TEXT,
    latest_recorded_population=INT,
    **_AUDIT_COLUMNS,
)

COUNTRIES = columns(
    country_id=ID,
    country_name=TEXT,
    formal_name=TEXT,
    iso_alpha3_code=TEXT,
    iso_numeric_code=INT,
    country_type=TEXT,
    latest_recorded_population=INT,
    continent=TEXT,
    world_region=TEXT,
    subregion=TEXT,
    **_AUDIT_COLUMNS,
)

PEOPLE = columns(
    person_id=ID,
    full_name=TEXT,
    preferred_name=TEXT,
    search_name=TEXT,
    is_permitted_to_logon=FLAG,
    logon_name=TEXT,
    is_external_logon_provider=FLAG,
    is_system_user=FLAG,
    is_employee=FLAG,
    is_salesperson=FLAG,
    phone_number=TEXT,
    fax_number=TEXT,
    email_address=TEXT,
)

CALENDAR = columns(
    date_key=INT,
    calendar_date=DATE,
    day_of_month=INT,
    week_day=INT,
    week_day_name=TEXT,
    month_number=INT,
    month_name=TEXT,
    quarter_number=INT,
    year_number=INT,
)

CODE_LIST = columns(code_id=ID, code_name=TEXT, **_AUDIT_COLUMNS)

CODE_LISTS = (
    "customer_categories",
    "buying_groups",
    "delivery_methods",
    "supplier_categories",
    "colors",
    "package_types",
)

# Maps each entity with a daily change feed to that feed's input table.
FEEDS = {
    "customers": "customer_changes",
    "suppliers": "supplier_changes",
    "cities": "cities",
    "state_provinces": "state_provinces",
    "countries": "countries",
}

# Source file schema for each entity.
ENTITIES = {
    "orders": ORDERS,
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "stock_items": STOCK_ITEMS,
    "cities": CITIES,
    "state_provinces": STATE_PROVINCES,
    "countries": COUNTRIES,
    "people": PEOPLE,
    "calendar": CALENDAR,
    **dict.fromkeys(CODE_LISTS, CODE_LIST),
}

# Schemas of the warehouse's input tables. ``file_date`` is the date of the row's source partition.
INPUT_TABLES = {
    "sales_orders": columns(*ORDERS, file_date=DATE),
    "sales_order_lines": columns(*ORDER_LINES, file_date=DATE),
    "customer_snapshot": CUSTOMERS,
    "customer_changes": columns(*CUSTOMERS, file_date=DATE),
    "supplier_snapshot": SUPPLIERS,
    "supplier_changes": columns(*SUPPLIERS, file_date=DATE),
    "stock_items": STOCK_ITEMS,
    "cities": columns(*CITIES, file_date=DATE),
    "state_provinces": columns(*STATE_PROVINCES, file_date=DATE),
    "countries": columns(*COUNTRIES, file_date=DATE),
    "code_lists": columns(*columns(list_name=TEXT), *CODE_LIST),
}

# The input tables that receive rows every day.
DAILY_TABLES = tuple(
    name for name, schema in INPUT_TABLES.items() if "file_date" in schema.names
)
