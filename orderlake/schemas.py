"""Explicit schemas for every feed, table and message. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDERS_TOPIC = "ecommerce_orders"
PROCESSED_TOPIC = "processed_orders"


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ORDER_ITEMS = _columns(
    order_item_id=LongType(),
    order_item_order_id=LongType(),
    order_item_product_id=LongType(),
    order_item_quantity=IntegerType(),
    order_item_subtotal=FloatType(),
    order_item_product_price=FloatType(),
)

ORDERS = _columns(
    orders_id=LongType(),
    orders_date=DateType(),
    order_customer_id=LongType(),
    order_status=StringType(),
)

CUSTOMERS = _columns(
    customer_id=LongType(),
    customer_firstname=StringType(),
    customer_lastname=StringType(),
    customer_age=StringType(),
    customer_sex=StringType(),
    customer_address=StringType(),
    customer_city=StringType(),
    customer_citycode=StringType(),
    customer_orderid=LongType(),
)

PRODUCTS = _columns(
    product_id=LongType(),
    product_quantity=IntegerType(),
    product_size=StringType(),
    product_owner=StringType(),
    product_price=FloatType(),
    product_site=StringType(),
)

CATEGORIES = _columns(
    categories_id=LongType(),
    categories_qty=IntegerType(),
    categories_group=StringType(),
)

DEPARTMENTS = _columns(departments_id=LongType(), departments_name=StringType())

PRODUCT_CATEGORIES = _columns(product_id=LongType(), categories_id=LongType())

CATEGORY_DEPARTMENTS = _columns(categories_id=LongType(), departments_id=LongType())

CSV_LINES = _columns(
    line_id=LongType(),
    source_table=StringType(),
    file_name=StringType(),
    line_text=StringType(),
)

ORDER_CHANGES = _columns(
    change_id=LongType(),
    changed_at=TimestampType(),
    landed_on=DateType(),
    change_type=StringType(),
    **{field.name: field.dataType for field in ORDERS},
)

WEB_ORDER = _columns(
    order_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    product_id=StringType(),
    category=StringType(),
    product_name=StringType(),
    brand=StringType(),
    websites=StringType(),
    order_location=StringType(),
    price=DoubleType(),
    quantity=IntegerType(),
    order_date=StringType(),
    shipping_address=StringType(),
    payment_method=StringType(),
)

# Maps web order columns to JSON field names, in serialization order.
JSON_FIELD_NAMES = {
    "order_id": "OrderID",
    "customer_id": "CustomerID",
    "order_status": "Status",
    "product_id": "ProductID",
    "category": "Category",
    "product_name": "ProductName",
    "brand": "Brand",
    "websites": "Websites",
    "order_location": "Location",
    "price": "Price",
    "quantity": "Quantity",
    "order_date": "OrderDate",
    "shipping_address": "ShippingAddress",
    "payment_method": "PaymentMethod",
}

ENVELOPE = _columns(
    topic=StringType(),
    partition_no=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    timestamp_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

DELIVERY_REPORTS = _columns(
    reported_at=TimestampType(),
    topic=StringType(),
    partition_no=IntegerType(),
    msg_offset=LongType(),
    error_text=StringType(),
)

TICKS = _columns(tick_value=LongType(), tick_time=TimestampType())

# The six CSV feeds. Fields are positional, and the first one is the row's id.
FEEDS = {
    "order_items": ORDER_ITEMS,
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
}
