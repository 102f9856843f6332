"""Explicit schemas for all source and mart tables. Schemas are never inferred from the data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Maps column names to Spark SQL types, in column order.
Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def empty_table_sql(schema: Schema) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return f"SELECT {columns} WHERE false"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return spark.sql(empty_table_sql(schema))


@dataclass(frozen=True, eq=False)
class Table:
    """An operational table. The source has no key constraints, so `id` may be null or duplicated."""

    name: str
    schema: Schema
    id: tuple[str, ...]
    surrogate_key: str
    ignored: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The columns used to compare rows."""
        return [name for name in self.schema if name not in self.ignored]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.id]

    @property
    def dated_schema(self) -> Schema:
        return {**self.schema, "extract_date": "date"}

    @property
    def reject_schema(self) -> Schema:
        comparison_schema = {name: self.schema[name] for name in self.columns}
        return {
            **comparison_schema,
            "extract_date": "date",
            "copies": "bigint",
            "reject_reason": "string",
        }


PRODUCT = Table(
    "product",
    {
        "prod_id": "bigint",
        "description": "string",
        "department": "string",
        "class": "string",
    },
    id=("prod_id",),
    surrogate_key="prod_key",
)

COMPANY = Table(
    "company",
    {
        "cu_id": "bigint",
        "name": "string",
        "supplier_flag": "string",
        "login_name": "string",
        "country": "string",
        "location": "string",
    },
    id=("cu_id",),
    surrogate_key="cu_key",
)

CUSTOMER = Table(
    "customer",
    {
        "do_id": "bigint",
        "first_name": "string",
        "full_name": "string",
        "last_name": "string",
        "dob": "date",
        "login_name": "string",
        "country": "string",
        "location": "string",
    },
    id=("do_id",),
    surrogate_key="do_key",
)

PRICE = Table(
    "price",
    {
        "row_id": "bigint",
        "cu_id": "bigint",
        "prod_id": "bigint",
        "unit_price": "double",
        "supplier_flag": "string",
    },
    id=("cu_id", "prod_id"),
    surrogate_key="row_key",
    ignored=("row_id",),
)

ORDERS = Table(
    "orders",
    {
        "order_num": "bigint",
        "parent_order_num": "bigint",
        "order_type": "string",
        "buyer": "bigint",
        "seller": "bigint",
        "prod_id": "bigint",
        "ordered_by": "bigint",
        "qty": "double",
        "unit_price": "double",
        "total_amount": "double",
        "order_date": "date",
        "shipping_address": "string",
        "delivery_contact": "string",
        "delivery_status": "string",
        "delivered_date": "date",
        "last_update_dt": "date",
    },
    id=("order_num",),
    surrogate_key="order_key",
)

DIMENSIONS = (PRODUCT, COMPANY, CUSTOMER)
TABLES = (*DIMENSIONS, PRICE, ORDERS)

FILE_LINES: Schema = {"file_name": "string", "line_no": "bigint", "line": "string"}

BATCH_LOG: Schema = {
    "batch_id": "bigint",
    "job_id": "bigint",
    "job_name": "string",
    "run_date": "date",
    "strt_tms": "timestamp_ntz",
    "end_tms": "timestamp_ntz",
    "status": "string",
    "error_message": "string",
    "bookmark": "string",
    "phase": "string",
}

JOB_CONFIG: Schema = {"job_id": "bigint", "job_name": "string", "phase": "string"}

VISIT_REVIEWS: Schema = {
    "username": "string",
    "seen_at": "timestamp_ntz",
    "verdict": "string",
}

AUDIT_COLUMNS: Schema = {
    "rcd_insert_dt": "timestamp_ntz",
    "rcd_update_dt": "timestamp_ntz",
}

PRICE_HISTORY: Schema = {
    "row_key": "bigint",
    "cu_key": "bigint",
    "from_date": "date",
    "to_date": "date",
    "cu_id": "bigint",
    "prod_key": "bigint",
    "prod_id": "bigint",
    "unit_price": "double",
    "supplier_flag": "string",
    **AUDIT_COLUMNS,
}

ORDER_FACT: Schema = {
    "order_key": "bigint",
    "order_num": "bigint",
    "parent_order_num": "bigint",
    "order_type": "string",
    "buyer_key": "bigint",
    "buyer": "bigint",
    "seller_key": "bigint",
    "seller": "bigint",
    "prod_key": "bigint",
    "prod_id": "bigint",
    "ordered_by": "bigint",
    "qty": "double",
    "unit_price": "double",
    "total_amount": "double",
    "order_date": "date",
    "shipping_address": "string",
    "delivery_contact": "string",
    "delivery_status": "string",
    "delivered_date": "date",
    **AUDIT_COLUMNS,
}

HIT: Schema = {
    "ip": "string",
    "identity": "string",
    "username": "string",
    "time": "timestamp",
    "tz_offset": "string",
    "request": "string",
    "status": "string",
    "size": "string",
    "referer": "string",
    "agent": "string",
}

CALENDAR: Schema = {
    "id": "date",
    "day_ky": "string",
    "month_ky": "string",
    "month_desc": "string",
    "month_start_date": "date",
    "month_end_date": "date",
    "quarter_ky": "string",
    "year_ky": "int",
    "half_year_ky": "string",
    "day_start_time": "string",
    "day_end_time": "string",
    "open_close_cd": "int",
    "row_insrt_tms": "timestamp_ntz",
    "row_updt_tms": "timestamp_ntz",
}


def dimension_schema(table: Table) -> Schema:
    return {
        table.surrogate_key: "bigint",
        **table.schema,
        "current_flg": "string",
        **AUDIT_COLUMNS,
    }


def _without_columns(schema: Schema, *columns: str) -> Schema:
    return {name: dtype for name, dtype in schema.items() if name not in columns}


# The star schema written by the legacy loader, which has fewer columns.
LEGACY_SCHEMAS: dict[Table, Schema] = {
    PRODUCT: _without_columns(
        dimension_schema(PRODUCT), "department", "class", "current_flg"
    ),
    COMPANY: _without_columns(
        dimension_schema(COMPANY), "supplier_flag", "current_flg"
    ),
    CUSTOMER: _without_columns(
        dimension_schema(CUSTOMER), "first_name", "last_name", "dob", "current_flg"
    ),
    PRICE: PRICE_HISTORY,
    ORDERS: _without_columns(
        ORDER_FACT,
        "parent_order_num",
        "ordered_by",
        "total_amount",
        "shipping_address",
        "delivery_contact",
        "delivered_date",
    ),
}
