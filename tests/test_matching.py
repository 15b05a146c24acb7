import itertools
import re
from collections import Counter, defaultdict
from datetime import date

from lakeline.plans.matching import duplicate_groups
from lakeline.queries import gold, matching
from lakeline.queries.inputs import RUN_DATE
from lakeline.schema import SOURCE_CUSTOMER
from tests.brute_force import edit_distance, folded, find_connected_components, table
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import create_df


def test_city_names_fuzzy_match_closest_reference_city(spark, data_dir):
    cities = table(data_dir, "city_regions")
    known_cities = {(city["nm_pais"], city["nm_cidade"]) for city in cities}
    city_counts = Counter(
        (row["nm_pais_cliente"], row["nm_cidade_cliente"])
        for row in table(data_dir, "customer_versions")
    )
    expected = []
    for (country, name), row_count in city_counts.items():
        if None in (country, name) or (country, name) in known_cities:
            continue
        candidates = sorted(
            (edit_distance(folded(name), folded(c["nm_cidade"])), c["cod_cidade"], c)
            for c in cities
            if c["nm_pais"] == country and folded(name)
        )
        match = (None,) * 4
        if candidates and candidates[0][0] <= 2:
            distance, city_id, city = candidates[0]
            match = (city_id, city["nm_cidade"], city["nm_regiao"], distance)
        expected.append((country, name, row_count, *match))
    assert_same_rows(
        collect_rows(matching.city_name_matching(spark, data_dir)), expected
    )


def test_similar_name_pairs_match_brute_force(spark, data_dir):
    by_birth_date = defaultdict(list)
    for row in table(data_dir, "customer_full_load"):
        birth_date, name = row["dt_nascimento_cliente"], folded(row["nm_cliente"] or "")
        if name and birth_date and birth_date > date(1900, 1, 1):
            by_birth_date[birth_date].append((row["cod_cliente"], name))
    expected = [
        (a, b, birth_date, distance)
        for birth_date, customers in by_birth_date.items()
        for (a, name_a), (b, name_b) in itertools.combinations(sorted(customers), 2)
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]
    assert_same_rows(
        collect_rows(matching.similar_name_pairs(spark, data_dir)), expected
    )


def expected_groups(customers: list[dict]) -> list[tuple]:
    keys_by_identifier = defaultdict(list)
    for row in customers:
        tax_id = re.sub("[^0-9]", "", row["nr_cpf"] or "")
        email = row["ds_email"] or ""
        if len(tax_id) == 11:
            keys_by_identifier[tax_id].append(row["cod_cliente"])
        if "@" in email:
            keys_by_identifier[email.strip(" ").lower()].append(row["cod_cliente"])
    edges = [(row["cod_cliente"],) * 2 for row in customers]
    for keys in keys_by_identifier.values():
        if len(keys) <= 10:
            edges += itertools.pairwise(keys)
    return [
        (key, min(group), len(group))
        for group in find_connected_components(edges)
        for key in group
    ]


def test_duplicate_groups_link_customers_by_shared_identifiers(spark, data_dir):
    expected = expected_groups(table(data_dir, "customer_full_load"))
    assert_same_rows(
        collect_rows(matching.duplicate_customer_groups(spark, data_dir)), expected
    )


def test_duplicate_groups_are_transitive_and_ignore_placeholder_identifiers(spark):
    # Synthetic identifiers: consecutive customers alternately share a tax ID and an email.
    chain = [
        {
            "cod_cliente": i,
            "nr_cpf": f"{i // 2:011d}",
            "ds_email": f"{(i + 1) // 2}@mail.example",
        }
        for i in range(500)
    ]
    at_limit = [
        {"cod_cliente": 1000 + i, "nr_cpf": None, "ds_email": "t@x.example"}
        for i in range(10)
    ]
    over_limit = [
        {"cod_cliente": 2000 + i, "nr_cpf": "9" * 11, "ds_email": None}
        for i in range(11)
    ]
    actual = collect_rows(
        duplicate_groups(
            create_df(spark, chain + at_limit + over_limit, SOURCE_CUSTOMER)
        )
    )
    assert_same_rows(actual, expected_groups(chain + at_limit + over_limit))
    assert Counter(size for _, _, size in actual) == {500: 500, 10: 10, 1: 11}


def test_master_record_uses_latest_valid_values_in_group(spark, data_dir):
    customers = {
        row["cod_cliente"]: row for row in table(data_dir, "customer_full_load")
    }
    groups = defaultdict(list)
    for key, master_key, _ in expected_groups(list(customers.values())):
        groups[master_key].append(customers[key])

    def get_latest_valid(rows, columns, is_valid):
        ranked = sorted(
            rows, key=lambda r: (r["dt_atualizacao"] or date.min, r["cod_cliente"])
        )
        latest = [
            {},
            *(row for row in ranked if is_valid(*[row[col] for col in columns])),
        ][-1]
        return [latest.get(col) for col in columns]

    address_cols = [
        "nm_pais_cliente",
        "nm_cidade_cliente",
        "nm_rua_cliente",
        "num_casa_cliente",
    ]
    phone_pattern = re.compile(r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}")
    expected = [
        (
            master_key,
            *[
                n and n.upper()
                for n in get_latest_valid(rows, ["nm_cliente"], lambda n: n is not None)
            ],
            *get_latest_valid(
                rows, address_cols, lambda *parts: None not in parts[1:3]
            ),
            *get_latest_valid(
                rows,
                ["telefone_cliente"],
                lambda phone: phone_pattern.fullmatch(phone or ""),
            ),
            *get_latest_valid(
                rows, ["dt_nascimento_cliente"], lambda dob: dob and dob <= RUN_DATE
            ),
            *get_latest_valid(
                rows, ["tp_pessoa"], lambda person_type: person_type in ("PF", "PJ")
            ),
            *get_latest_valid(rows, ["vl_renda"], lambda income: income is not None),
            len(rows),
        )
        for master_key, rows in groups.items()
    ]
    assert_same_rows(
        collect_rows(gold.gold_master_customers(spark, data_dir)), expected
    )
