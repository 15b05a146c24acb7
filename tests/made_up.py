"""Small test datasets. All names, phone numbers, tax IDs and addresses are synthetic."""

import csv
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeline import schema
from lakeline.sources.registry import TABLES

VALID_PHONE = "(11)91234-5678"
JUNE_FIRST = datetime(2025, 6, 1)


def customer(key=1, **values) -> dict:
    """Build a customer record whose defaults pass every quality rule; ``values`` override them."""
    return {
        "cod_cliente": key,
        "nm_cliente": "Lia Prado",
        "nm_pais_cliente": "Norte",
        "nm_cidade_cliente": "Vila Alta",
        "nm_rua_cliente": "Rua Um",
        "num_casa_cliente": 7,
        "telefone_cliente": VALID_PHONE,
        "dt_nascimento_cliente": date(1990, 5, 17),
        "dt_atualizacao": date(2025, 1, 10),
        "tp_pessoa": "PF",
        "vl_renda": 2500.0,
        **values,
    }


def make_change(
    change_id: int, key: int, op: str = "U", minute: float = 0, **values
) -> dict:
    """Build a customer CDC event ``minute`` minutes into June 2025, with no capture lag."""
    change_ts = JUNE_FIRST + timedelta(minutes=minute)
    row = {"cod_cliente": key} if op == "D" else customer(key)
    header = {
        "change_id": change_id,
        "op": op,
        "change_ts": change_ts,
        "captured_ts": change_ts,
    }
    return {**header, **row, **values}


def make_row(table_schema: StructType, *values) -> dict:
    return dict(zip(table_schema.names, values))


def to_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def create_df(
    spark: SparkSession, rows: list[dict], table_schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def write_parquet_file(
    directory: Path, rows: list[dict], table_schema: StructType
) -> None:
    """Write ``rows`` to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, table_schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def write_csv(directory: Path, customers: list[dict]) -> None:
    """Write ``customers`` to a new CSV export in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    with open(
        directory / f"{len(list(directory.iterdir()))}.csv", "w", newline=""
    ) as file:
        writer = csv.DictWriter(file, schema.CUSTOMER.names)
        writer.writeheader()
        writer.writerows(customers)


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    for name, table_schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), table_schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_empty_tables(directory: Path) -> str:
    return write_tables(directory, {})


def write_edge_case_tables(directory: Path) -> str:
    return write_tables(directory, generate_edge_case_tables())


CITIES = [
    make_row(schema.CITY, *row)
    for row in [
        (1, "Norte", "Vila Alta", "Monte", "Serra"),
        (2, "Norte", "São Brás", "Monte", "Serra"),
        (3, "Sul", "Vila Alta", "Praia", "Costa"),
        (4, "Sul", "Porto Fundo", "Baía", "Costa"),
        (5, "Norte", "Vila Alba", "Campo", "Vale"),
        (6, "Sul", "Porto Fundo", "Campo", "Vale"),
    ]
]

_KEYS = [*range(1, 40), *[1] * 20, -5, 0, 2**40, 2**63 - 1, -(2**63)]
_DAYS = [date(2025, 1, 14), date(2025, 1, 15), date(2025, 3, 14), date(2025, 3, 15)]
_DAYS += [date(2025, 5, 31), date(2025, 6, 1), date(2025, 7, 1), date(2025, 7, 2)]
_DAYS += [date(1500, 2, 28)]
_DELIVERIES = [date(2025, 1, 1), date(2025, 3, 1), date(2025, 3, 16), date(2025, 6, 1)]
_PHONES = [
    VALID_PHONE,
    "(21)90000-0001",
    VALID_PHONE + "\n",
    " " + VALID_PHONE,
    "(11)９1234-5678",
    "",
]
_EMAILS = [
    "lia@mail.example",
    " LIA@mail.example ",
    "@",
    "lia.example",
    "",
    "zé@mail.example",
]
_VALUES_BY_COLUMN = {
    "nm_cliente": [
        "Lia Prado",
        "lia  prádo",
        "João",
        "João",
        "Вера",
        "",
        " ",
        "😀 Ltda",
    ],
    "nm_pais_cliente": ["Norte", "Norte", "Sul", "norte"],
    "nm_cidade_cliente": [
        "Vila Alta",
        "São Brás",
        "Porto Fundo",
        "VILA ALTA ",
        "Sao Bras",
        "",
    ],
    "nm_rua_cliente": ["Rua Um", "Rua Dois, fundos", "", "x" * 3000],
    "num_casa_cliente": [7, 0, -1, 2**31 - 1],
    "telefone_cliente": _PHONES,
    "dt_nascimento_cliente": [
        date(1990, 5, 17),
        date(1900, 1, 1),
        date(2007, 7, 1),
        *_DAYS[2:8],
    ],
    "dt_atualizacao": _DAYS,
    "tp_pessoa": ["PF", "PF", "PJ", "pf", "PJ "],
    "vl_renda": [
        2500.0,
        0.1,
        0.0,
        -0.0,
        -30.25,
        9999999.99,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "nr_cpf": ["111.222.333-44", "11122233344", "555.666.777-88", "123", "isento"],
    "ds_email": _EMAILS,
}

# Intentionally malformed CSV lines.
_CSV_LINES = [
    "",
    "   ",
    ",,,,,,,,,,",
    ",".join(schema.CUSTOMER.names),
    '"7","Lia, a","",Vila Alta, Rua Um ,007,(11)91234-5678,1990-05-17,2025-01-10,PF,"12.5"',
    "7,lia b,Norte,Vila Alta,Rua Um,7,119,1990-05-17,2025-01-10,PF,12",
    "7,LIA B,Norte,Vila Alta,Rua Um,7,(11)91234-5678,1990-05-17,2025-01-10,PF,-12",
    "7.0,Rui,Norte,Vila Alta,Rua Um,7,,1990-05-17,2025-01-10,PF,1",
    "+8,Rui,Norte,Vila Alta,Rua Um,7,,1990-05-17,2025-01-10,PF,1",
    "9223372036854775808,Rui,Norte,Vila Alta,Rua Um,7,,,,PF,1",
    "-9223372036854775808,Rui,Norte,Vila Alta,Rua Um,2147483648,,,,PF,1",
    "9,Rui,Norte,Vila Alta,Rua Um,S/N,,31/12/2020,2025-02-30,PF,N/D",
    "10,Rui,Norte,Vila Alta,Rua Um,７,,2020-1-5,0000-00-00,PF,1e3",
    "11,Rui,Norte,Vila Alta,Rua Um, 7,,1990,2025-01-10,PF,NaN",
    '12,Rui,Norte,Vila Alta,Rua Um,7,,1990-05-17,2025-01-10,PF,"12,5"',
    "13,Rui,Norte,Vila Alta,Rua Um, fundos,7,,1990-05-17,2025-01-10,PF,1",
    "14,Rui,Norte,Vila Alta,Rua Um,7,,1990-05-17,2025-01-10,PF,1,",
    "15,Rui,Norte,Vila Alta,Rua Um,7,,1990-05-17,2025-01-10,PF",
    "#16,Rui,Norte",
    "17",
    f"18,Вера,Norte,Vila Alta,{'x' * 9000},7,,2024-02-29,1500-02-28,PF,0.10",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables from a few edge-case values, so ties, nulls and duplicates are common."""
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.15 else rng.choice(values)

    latest_by_key = {}

    def random_customer(key):
        new_values = {
            name: pick_or_null(values) for name, values in _VALUES_BY_COLUMN.items()
        }
        unchanged = {
            n: v for n, v in latest_by_key.get(key, {}).items() if rng.random() < 0.8
        }
        latest_by_key[key] = {**new_values, **unchanged}
        return {
            "cod_cliente": key,
            **latest_by_key[key],
            "dt_atualizacao": new_values["dt_atualizacao"],
        }

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), k=len(rows) + len(rows) // 5
        )

    def random_cdc_header(change_id):
        day_offset = rng.choice([-1, 0, 8, 15, 15, 20, 29, 30, -84])
        change_ts = JUNE_FIRST + timedelta(
            days=day_offset, minutes=rng.choice([0, 0, 30, 60, 91, 150, 1439])
        )
        lag = timedelta(seconds=rng.choice([0, 0.25, 3, -2, 4000, 3e6]))
        op = rng.choice("IUUUUDDu")
        return {
            "change_id": change_id,
            "op": op,
            "change_ts": change_ts,
            "captured_ts": change_ts + lag,
        }

    def random_customer_change(change_id):
        header = random_cdc_header(change_id)
        key = rng.choice(_KEYS)
        return {
            **header,
            **({"cod_cliente": key} if header["op"] == "D" else random_customer(key)),
        }

    def random_contact_change(change_id):
        contact_type = pick_or_null(["TELEFONE", "EMAIL", "email"])
        contact = {
            "cod_cliente": pick_or_null([*_KEYS, 777]),
            "tp_contato": contact_type,
        }
        contact["ds_contato"] = pick_or_null(_PHONES + _EMAILS)
        return {
            **random_cdc_header(change_id),
            "cod_contato": rng.randrange(120),
            **contact,
        }

    def random_period():
        timestamps = [
            JUNE_FIRST + timedelta(days=days) for days in (-3, 0, 10, 15, 20, 30)
        ]
        return rng.choice(timestamps[:4]), pick_or_null(timestamps)

    users = ["u0001", "u0002", "u0003", "u0004", "ops"]
    groups = ["ops", "marketing", "guests"]
    tables = ["bronze", "silver", "gold_customers", "gold_aggregates", "payroll"]
    column_lists = [
        [],
        ["nm_cliente"],
        [None],
        [None, "nr_cpf"],
        ["num_telefone_cliente"],
        ["NR_CPF"],
    ]
    grants = [
        (
            rng.choice(["user", "group", "role"]),
            rng.choice(users + groups[:2]),
            rng.choice(tables),
        )
        + (pick_or_null(["Serra", "Costa", "Vale", "Gone"]), rng.random() < 0.5)
        for _ in range(60)
    ]
    grants += [
        ("user", "u0002", "gold_customers", r, r == "Serra") for r in ("Serra", "Costa")
    ]
    return {
        "customer_versions": add_duplicates(
            [
                {
                    "seq": seq,
                    **random_customer(pick_or_null(_KEYS)),
                    "dt_arquivo": rng.choice(_DELIVERIES),
                }
                for seq in rng.sample(range(-50, 1000), 300)
            ]
        ),
        "customer_csv_lines": [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id, lines in enumerate([_CSV_LINES, [], _CSV_LINES[4:9]])
            for line_no, line in enumerate(
                [",".join(schema.CUSTOMER.names), *lines], start=1
            )
        ],
        "customer_full_load": [
            random_customer(key) for key in [*sorted(set(_KEYS))[::2], *range(50, 70)]
        ],
        "customer_cdc": add_duplicates(
            [random_customer_change(i) for i in rng.sample(range(900), 260)]
        ),
        "contact_cdc": add_duplicates(
            [random_contact_change(i) for i in rng.sample(range(900), 200)]
        ),
        "city_regions": CITIES,
        "group_members": add_duplicates(
            [
                {"user_name": rng.choice(users), "group_name": rng.choice(groups)}
                for _ in range(10)
            ]
        ),
        "access_grants": [
            make_row(schema.ACCESS_GRANT, i, *grant) for i, grant in enumerate(grants)
        ],
        "access_requests": add_duplicates(
            [
                {
                    "request_id": i,
                    "request_ts": JUNE_FIRST
                    + timedelta(days=[-99, 0, 15, 20][i % 4], hours=i % 3),
                    "user_name": pick_or_null([*users, "nobody"]),
                    "table_name": rng.choice(tables),
                    "cod_cliente": pick_or_null([*_KEYS, 777]),
                    "column_names": pick_or_null(column_lists),
                }
                for i in range(300)
            ]
        ),
        "match_reviews": [
            make_row(
                schema.MATCH_VERDICT,
                i,
                *rng.choices(_KEYS, k=2),
                pick_or_null([True, False]),
            )
            for i in range(-5, 40)
        ],
        "membership_periods": [
            make_row(
                schema.MEMBERSHIP_PERIOD,
                i,
                rng.choice(users),
                rng.choice(groups),
                *random_period(),
            )
            for i in range(25)
        ],
        "grant_periods": [
            make_row(schema.GRANT_PERIOD, i, *grant, *random_period())
            for i, grant in enumerate(2 * grants)
        ],
    }
