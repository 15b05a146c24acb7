"""Schemas and column names for the customer registry and its related feeds."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_MOMENT = TimestampNTZType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The eleven customer fields, in the registry's export order.
CUSTOMER = record(
    cod_cliente=_BIGINT,
    nm_cliente=_TEXT,
    nm_pais_cliente=_TEXT,
    nm_cidade_cliente=_TEXT,
    nm_rua_cliente=_TEXT,
    num_casa_cliente=_INT,
    telefone_cliente=_TEXT,
    dt_nascimento_cliente=_DATE,
    dt_atualizacao=_DATE,
    tp_pessoa=_TEXT,
    vl_renda=_DOUBLE,
)

# Exported history: one row per delivered version. Rows with the same ``seq`` are duplicates.
CUSTOMER_VERSION = record(record(seq=_BIGINT), CUSTOMER, dt_arquivo=_DATE)
CSV_LINE = record(file_id=_BIGINT, line_no=_BIGINT, line=_TEXT)

# Source database tables and CDC logs. CDC rows with the same ``change_id`` are duplicates.
SOURCE_CUSTOMER = record(CUSTOMER, nr_cpf=_TEXT, ds_email=_TEXT)
SOURCE_CONTACT = record(
    cod_contato=_BIGINT, cod_cliente=_BIGINT, tp_contato=_TEXT, ds_contato=_TEXT
)
CHANGE_HEADER = record(
    change_id=_BIGINT, op=_TEXT, change_ts=_MOMENT, captured_ts=_MOMENT
)
CUSTOMER_CHANGE = record(CHANGE_HEADER, SOURCE_CUSTOMER)
CONTACT_CHANGE = record(CHANGE_HEADER, SOURCE_CONTACT)

CITY = record(
    cod_cidade=_BIGINT, nm_pais=_TEXT, nm_cidade=_TEXT, nm_estado=_TEXT, nm_regiao=_TEXT
)
GROUP_MEMBER = record(user_name=_TEXT, group_name=_TEXT)
ACCESS_GRANT = record(
    grant_id=_BIGINT,
    grantee_type=_TEXT,
    grantee=_TEXT,
    table_name=_TEXT,
    nm_regiao=_TEXT,
    sees_sensitive=_BOOLEAN,
)

# Membership and grant history. Periods are [valid_from, valid_to); valid_to is null while active.
_PERIOD_FIELDS = {"valid_from": _MOMENT, "valid_to": _MOMENT}
MEMBERSHIP_PERIOD = record(record(period_id=_BIGINT), GROUP_MEMBER, **_PERIOD_FIELDS)
GRANT_PERIOD = record(record(period_id=_BIGINT), ACCESS_GRANT[1:], **_PERIOD_FIELDS)

ACCESS_REQUEST = record(
    request_id=_BIGINT,
    request_ts=_MOMENT,
    user_name=_TEXT,
    table_name=_TEXT,
    cod_cliente=_BIGINT,
    column_names=ArrayType(_TEXT),
)
MATCH_VERDICT = record(
    review_id=_BIGINT,
    cod_cliente_a=_BIGINT,
    cod_cliente_b=_BIGINT,
    same_customer=_BOOLEAN,
)

KEY = "cod_cliente"
NAME = "nm_cliente"
COUNTRY = "nm_pais_cliente"
CITY_NAME = "nm_cidade_cliente"
STREET = "nm_rua_cliente"
HOUSE_NUMBER = "num_casa_cliente"
SOURCE_PHONE = "telefone_cliente"
PHONE = "num_telefone_cliente"
BIRTH_DATE = "dt_nascimento_cliente"
VERSION_DATE = "dt_atualizacao"
PERSON_TYPE = "tp_pessoa"
INCOME = "vl_renda"
TAX_ID = "nr_cpf"
EMAIL = "ds_email"
CONTACT_KEY = "cod_contato"
DELIVERY_DATE = "dt_arquivo"
PROCESSING_DATE = "anomesdia"
SOURCE_TABLE = "source_table"
CHANGE_DATE = "change_date"
DELIVERY_COUNT = "num_deliveries"
REGION = "nm_regiao"
STATE = "nm_estado"

# Customer attribute columns: every field except the key and the version date.
ATTRIBUTES = tuple(name for name in CUSTOMER.names if name not in (KEY, VERSION_DATE))

# Person type codes.
INDIVIDUAL, COMPANY = "PF", "PJ"

# CDC operation codes.
INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort keys, ordered oldest to newest with nulls first.
VERSION_ORDER = (VERSION_DATE, "seq")
CHANGE_ORDER = ("change_ts", "change_id")

# Primary key and CDC schema of each replicated source table.
PRIMARY_KEYS = {"customer": KEY, "contact": CONTACT_KEY}
CHANGE_SCHEMAS = {"customer": CUSTOMER_CHANGE, "contact": CONTACT_CHANGE}
