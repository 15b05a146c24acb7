"""DuckDB SQL fragments shared by multiple queries."""

from lakeline import schema


def listed(names) -> str:
    """Join ``names`` into a comma-separated list."""
    return ", ".join(names)


def is_valid_phone(value: str) -> str:
    """Build a predicate that checks whether ``value`` is a well-formed phone number."""
    return rf"regexp_full_match({value}, '\([0-9]{{2}}\)[0-9]{{5}}-[0-9]{{4}}')"


def lake_columns(phone_expr: str) -> str:
    """Build the select list of the lake's eleven customer columns, using ``phone_expr`` for the phone."""
    return f"""cod_cliente, upper(nm_cliente) AS nm_cliente, nm_pais_cliente, nm_cidade_cliente,
        nm_rua_cliente, num_casa_cliente, {phone_expr} AS num_telefone_cliente, dt_nascimento_cliente,
        dt_atualizacao, tp_pessoa, vl_renda"""


def age(as_of: str) -> str:
    """Build an expression for a customer's age in years on ``as_of``."""
    return f"floor(({as_of} - dt_nascimento_cliente) / 365.25::DOUBLE)::BIGINT"


def rule_conditions(as_of: str = "DATE '2025-07-01'") -> dict[str, str]:
    """Return the predicates of the eight data quality rules, keyed by rule name."""
    return {
        "is_nome_preenchido": "nm_cliente IS NOT NULL",
        "is_endereco_minimo": "nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL",
        "has_contato": "num_telefone_cliente IS NOT NULL",
        "is_telefone_valido": f"num_telefone_cliente IS NULL OR {is_valid_phone('num_telefone_cliente')}",
        "is_dt_nascimento_valida": f"(dt_nascimento_cliente > {as_of}) IS NOT TRUE",
        "is_tp_pessoa_valido": "tp_pessoa IN ('PF', 'PJ')",
        "is_consistente": "(tp_pessoa = 'PF' AND dt_nascimento_cliente IS NULL) IS NOT TRUE",
        "is_atual": f"(dt_atualizacao <= {as_of}) IS TRUE",
    }


def with_quality_results(relation: str, as_of: str = "DATE '2025-07-01'") -> str:
    """Add the per-rule results, quality score and overall pass/fail flag to ``relation``."""
    conditions = rule_conditions(as_of)
    return f"""(
        SELECT *, {' + '.join(f'{name}::INT' for name in conditions)} AS quality_score,
               {' AND '.join(conditions)} AS is_good_record
        FROM (SELECT *, {listed(f'({condition}) AS {name}' for name, condition in conditions.items())} FROM {relation})
    )"""


def join_region(relation: str) -> str:
    """Left join ``relation`` to the deduplicated city lookup to add region and state."""
    return f"""(
        SELECT r.*, c.nm_regiao, c.nm_estado
        FROM {relation} r
        LEFT JOIN (
            SELECT * FROM city_regions
            QUALIFY row_number() OVER (PARTITION BY nm_pais, nm_cidade ORDER BY cod_cidade) = 1
        ) c ON c.nm_pais = r.nm_pais_cliente AND c.nm_cidade = r.nm_cidade_cliente
    )"""


def newest(relation: str, partition_by: str = "cod_cliente") -> str:
    """Select the latest version in each ``partition_by`` group of ``relation``."""
    return f"""(
        SELECT * FROM {relation} QUALIFY row_number() OVER (
            PARTITION BY {partition_by} ORDER BY dt_atualizacao DESC NULLS LAST, seq DESC) = 1
    )"""


def last_change(relation: str, key: str = "cod_cliente") -> str:
    """Select the latest change for each ``key`` in ``relation``."""
    return f"""(
        SELECT * FROM {relation} QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY change_ts DESC, change_id DESC) = 1
    )"""


def state(changes: str = "customer_cdc") -> str:
    """Reconstruct the source customer table by applying CDC ``changes`` to the full load."""
    return f"""(
        SELECT {SOURCE_COLUMNS}, change_id AS last_change_id FROM {last_change(changes)}
        WHERE op <> 'D'
        UNION ALL
        SELECT {SOURCE_COLUMNS}, NULL FROM customer_full_load
        WHERE cod_cliente NOT IN (SELECT cod_cliente FROM {changes})
    )"""


def differing_columns(left: str, right: str, columns) -> str:
    """Build an expression listing the ``columns`` whose values differ between two rows."""
    cases = [
        f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END"
        for c in columns
    ]
    return f"list_filter([{listed(cases)}], lambda name: name IS NOT NULL)"


SOURCE_COLUMNS = listed(schema.SOURCE_CUSTOMER.names)
CLEAN_PHONE = (
    f"CASE WHEN {is_valid_phone('telefone_cliente')} THEN telefone_cliente END"
)
AGE = age("DATE '2025-07-01'")
FINITE_INCOME = "CASE WHEN isfinite(vl_renda) THEN vl_renda END"
LATEST_VERSIONS = newest("customer_versions")
BRONZE = f"""(
    SELECT {lake_columns('telefone_cliente')}, '20250701' AS anomesdia, seq FROM customer_versions
)"""
SILVER = f"(SELECT {lake_columns(CLEAN_PHONE)}, '20250701' AS anomesdia, seq FROM {LATEST_VERSIONS})"
CURRENT_STATE = state()
ALL_CHANGE_FEEDS = """(
    SELECT 'customer' AS source_table, cod_cliente AS primary_key, change_id, op, change_ts,
           captured_ts
    FROM customer_cdc
    UNION ALL
    SELECT 'contact', cod_contato, change_id, op, change_ts, captured_ts FROM contact_cdc
)"""
METRICS = """count(*) AS total_registros,
    sum((is_good_record IS TRUE)::INT)::BIGINT AS registros_validos,
    sum((is_good_record IS NOT TRUE)::INT)::BIGINT AS registros_invalidos,
    avg(quality_score) AS avg_quality_score,
    avg(is_telefone_valido::INT) AS pct_telefone_valido,
    avg(is_endereco_minimo::INT) AS pct_endereco_completo,
    avg(has_contato::INT) AS pct_com_contato"""

# The full load plus deduplicated CDC events, numbered chronologically per customer.
CHANGE_TIMELINE = """(
    SELECT *, row_number() OVER (
        PARTITION BY cod_cliente ORDER BY change_ts NULLS FIRST, change_id) AS n
    FROM (
        SELECT DISTINCT * FROM customer_cdc
        UNION ALL BY NAME
        SELECT *, 'I' AS op FROM customer_full_load
    )
)"""


def _parse_field(position: int, pattern: str, sql_type: str) -> str:
    raw_field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({raw_field}, '{pattern}') THEN try_cast({raw_field} AS {sql_type}) END"


_WHOLE = "-?[0-9]+"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Parsed CSV export lines with raw ``fields`` and typed columns. Skips headers and blank lines.
CSV_RECORDS = rf"""(
    SELECT *, {_parse_field(1, _WHOLE, 'BIGINT')} AS cod_cliente, fields[2] AS nm_cliente,
           fields[3] AS nm_pais_cliente, fields[4] AS nm_cidade_cliente,
           fields[5] AS nm_rua_cliente, {_parse_field(6, _WHOLE, 'INT')} AS num_casa_cliente,
           fields[7] AS telefone_cliente, {_parse_field(8, _DAY, 'DATE')} AS dt_nascimento_cliente,
           {_parse_field(9, _DAY, 'DATE')} AS dt_atualizacao, fields[10] AS tp_pessoa,
           {_parse_field(11, _WHOLE + '([.][0-9]+)?', 'DOUBLE')} AS vl_renda
    FROM (
        SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                                 lambda field: nullif(trim(field, '"'), '')) AS fields
        FROM customer_csv_lines WHERE line_no <> 1 AND trim(line) <> ''
    )
)"""
