"""Source tables for the tests. All names, tax IDs and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import rules
from tallyhouse.sources.schemas import SCHEMAS
from tests.workbook_builder import HEADER, build_workbook

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}

ACTIVE = "Conectado/Ativo"
CANCELLED = "Cancelado"
PAUSED = "Pausado"
PERSON_ID = "000.000.001-00"
COMPANY_ID = "00.000.002/0001-00"


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_table(directory / f"{table}.parquet", table, rows)
    return str(directory)


def entry(
    arquivo="a.xlsx",
    linha=2,
    *,
    received="2025-04-02",
    document="D-1",
    account="3.1 Fibra",
    city="Itaúna",
    day="2025-03-04",
    amount="10",
) -> tuple:
    received_at = datetime.fromisoformat(received)
    return arquivo, linha, received_at, document, account, city, day, amount, None, None


def make_package(day="2025-12-31", contract=1, status=ACTIVE, price="10") -> tuple:
    return day and date.fromisoformat(day), contract, status, price and Decimal(price)


def make_invoice(
    invoice_id, day="2025-12-10", amount="100", *, city=100, customer=1, flags=(None, 0)
):
    billed_on = day and date.fromisoformat(day)
    return invoice_id, city, customer, billed_on, amount and Decimal(amount), *flags


# A small company with complete master data, except that the CRM city NOVA (code 300,
# referenced by contract 3) is missing from the warehouse dimensions.
COMPANY_TABLES = {
    "planilhas": [],
    "planilhas_plano": [],
    "lancamentos": [entry()],
    "plano_contas": [
        (2, "3.1 Fibra", "Internet", "Fibra", "Receita"),
        (3, "5.1 Postes", "Rede", "Postes", "Custo"),
    ],
    "orcamento": [],
    "pacotesdiarios": [make_package()],
    "contratos": [(1, 100, 1), (2, 200, 1), (3, 300, 1)],
    "clientes": [
        (100, 1, "Ana", PERSON_ID),
        (200, 1, "Loja", COMPANY_ID),
        (300, 1, "Rui", None),
    ],
    "docreceber": [make_invoice(1)],
    "cidade": [(1, 100, "ITAUNA", 10), (2, 200, "TAUBATE", 20), (3, 300, "NOVA", 20)],
    "regional": [(1, 10, "CENTRO"), (2, 20, "VALE")],
    "dim_membros": [
        (11, "regional", "Centro", 1),
        (12, "regional", "Vale", 2),
        (21, "cidade", "Itaúna", 1),
        (22, "cidade", "Taubaté", 2),
        (31, "natureza", "Receita", None),
        (32, "natureza", "Custo", None),
        (41, "item", "Internet", None),
        (42, "item", "Rede", None),
        (51, "detalhe", "Fibra", None),
        (52, "detalhe", "Postes", None),
        (61, "conta", "3.1 FIBRA", None),
        (62, "conta", "5.1 Postes", None),
    ],
    "dim_regional_cidade": [
        (501, 21, 11, 20220101, date(2022, 1, 1), None, True),
        (502, 22, 12, 20220101, date(2022, 1, 1), None, True),
    ],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicate keys, ties, gaps and one hot key each."""
    rng = random.Random(seed)

    def random_choice(*values, null_rate=0.05):
        return None if rng.random() < null_rate else rng.choice(values)

    def random_date(start, num_days, null_rate=0.05):
        return random_choice(
            start + timedelta(days=rng.randrange(num_days)), null_rate=null_rate
        )

    def random_amount():
        return random_choice(
            *map(Decimal, ("0", "0.01", "10", "10", "19.90", "-35.55", "250"))
        )

    cities = [
        "Itaúna",
        "Taubaté",
        "Unaí",
        "Sapucaí-Mirim",
        "Caxambu",
        "Pará",
        "PARA",
        "Ubá",
        None,
    ]
    city_variants = [
        *cities,
        " ITAU\u0301NA\u00a0regional",
        "são  paulo",
        "Sapucai Mirim",
        "Congonhal",
    ]
    city_variants += ["Itauma", "Una", "U", "", "Lugar Nenhum"]
    accounts = [
        "3.1 Fibra",
        "3.1 fibra",
        "4.1 ICMS",
        "5.1 Postes",
        "5083004",
        "6.1 Folha",
        "",
    ]
    natures = ["Receita", "receita ", "Dedução", "Custo", "Despesa", "Financeiro"]
    items = ["Internet", " INTERNET", "Rede", "Pessoal"]
    details = ["Fibra", "Outros", "Salários"]
    labels = {
        "conta": [*accounts[1:], "5.1  POSTES"],
        "natureza": natures[1:],
        "item": [*items[1:], None],
        "detalhe": ["Fibra", "Outros", "Salarios", " "],
    }
    members = [
        ("regional", f"Região {crm_id}", crm_id) for crm_id in (1, 2, 3, 4, 5, 6, 6)
    ]
    members += [("cidade", name, crm_id) for crm_id, name in enumerate(cities, 1)]
    members += [
        (dimension, name, None) for dimension, names in labels.items() for name in names
    ]

    def make_ledger_row(row_number):
        is_dirty = row_number % 2 == 0
        entry_date = (
            random_date(date(2021, 11, 1), 1620, 0)
            if is_dirty
            else random_date(date(2022, 1, 1), 1460, 0)
        )
        raw_date = rng.choice(
            [f"{entry_date}", f"{entry_date} 23:59:59", f"{entry_date:%d/%m/%Y}"]
        )
        amount = rng.choice(
            ["-10", "-10.005", f"{rng.randint(-9000, 6000) / 100}", "7"]
        )
        account = random_choice("3.1  Fibra", "5083004.0", "4.1 ICMS", null_rate=0)
        city = "Itaúna"
        if is_dirty:
            raw_date = random_choice(
                *[raw_date] * 12, "2025-03-04", "2025-02-31", "2025-3-4", "2052-01-09"
            )
            amount = random_choice(
                *[amount] * 12, "0", "-90000", "1,5", "1e3", "", "1000000000000"
            )
            account = random_choice(*accounts, "9.9 Nova")
            city = random_choice(*city_variants)
        received_at = datetime(
            entry_date.year, entry_date.month, entry_date.day
        ) + timedelta(random_choice(-40, 20, 200, null_rate=0))
        workbook_name = f"w{row_number % 40}.xlsx" if row_number % 3 else "hot.xlsx"
        document = random_choice("D-1", " D-1", "d-1", " ", f"D-{row_number // 4}")
        remark = random_choice('a;"b"\r\nc', "", " ", null_rate=0.5)
        cells = document, account, city, raw_date, amount, remark, None
        return workbook_name, row_number, received_at, *cells

    entries = [make_ledger_row(row_number) for row_number in range(900)]
    duplicates = [
        (f"again{row[1] % 3}.xlsx", *row[1:]) for row in rng.sample(entries, 80)
    ]
    duplicates += [
        (row[0], -row[1] - 1, *row[2:]) for row in rng.sample(entries + duplicates, 40)
    ]

    city_codes = (100, 100, 100, 200, 300, 400, 500, 600, 700, 999)
    contract_ids = [-65, -1, 0, 63, 64, 2**40, *range(1, 30)]
    snapshot_dates = [
        "0205-03-04",
        "2021-12-31",
        "2025-05-31",
        "2025-06-15",
        "2025-06-30",
        "2025-10-31",
    ]
    snapshot_dates += ["2025-11-30", "2025-12-29", "2025-12-31"]
    statuses = [*[ACTIVE] * 12, *rules.STATUSES, "conectado/ativo", "Em Migração", ""]
    return {
        "planilhas": [
            (
                "ok.xlsx",
                datetime(2026, 1, 5),
                build_workbook(HEADER, ["2025-12-01", "D", "1", "x", "2"]),
            ),
            (
                "broken.xlsx",
                datetime(2026, 1, 5),
                b"made-up bytes that are no workbook",
            ),
        ],
        "planilhas_plano": [],
        "lancamentos": list({row[:2]: row for row in entries + duplicates}.values()),
        "plano_contas": [
            *[
                (
                    row_number,
                    random_choice(*accounts),
                    random_choice(*items),
                    random_choice(*details),
                    random_choice(*natures),
                )
                for row_number in range(20)
            ],
            (20, " 3.1 Fibra", "Internet", "Fibra", "Receita"),
            (21, "5083004", "Rede", "Outros", "Custo"),
            (22, "4.1 ICMS", "Pessoal", None, "Dedução"),
        ],
        "orcamento": [
            (
                random_date(date(2021, 10, 1), 1800),
                random_choice(*range(126, 133)),
                random_choice(101, 102, 103),
                random_amount(),
            )
            for _ in range(500)
        ],
        "pacotesdiarios": [
            (
                random_choice(*map(date.fromisoformat, snapshot_dates)),
                random_choice(*[63] * 18, *contract_ids, 77),
                random_choice(*statuses),
                random_amount(),
            )
            for _ in range(700)
        ],
        "contratos": [
            (contract_id, random_choice(*city_codes), random_choice(1, 2, 3, 4))
            for contract_id in contract_ids
        ],
        "clientes": [
            (
                random_choice(*city_codes),
                random_choice(1, 2, 3),
                random_choice(
                    "Ana", "João  D’Ávila", "Vila-Açu 2º!", "Loja", "Webmaster", "x rBc"
                ),
                random_choice(PERSON_ID, COMPANY_ID, "123456789012", ""),
            )
            for _ in range(40)
        ],
        "docreceber": [
            (
                invoice_id,
                random_choice(*city_codes),
                random_choice(1, 1, 2, 3, 4),
                random_choice(
                    random_date(date(2024, 1, 1), 750),
                    random_date(date(2025, 6, 1), 214),
                    date(2044, 5, 6),
                ),
                random_amount(),
                random_choice(*[0] * 9, 1, null_rate=0.4),
                random_choice(*[0] * 9, 2, null_rate=0.4),
            )
            for invoice_id in range(800)
        ],
        "cidade": [
            (1, 100, "ITAUNA", 10),
            (2, 100, "TAUBATE  NOVA", 20),
            (3, 200, "Cidade Teste", 10),
            (4, 300, "AXIS TELECOM", 20),
            (5, 400, None, 30),
            (6, 500, "PARA", 40),
            (7, 600, "PARA", 99),
            (8, None, "UBA", None),
            (30, 700, " NOVA ", 50),
        ],
        "regional": [
            (1, 10, "CENTRO"),
            (2, 20, "VALE"),
            (3, 20, "Inativo"),
            (4, 30, None),
            (5, 40, "INATIVO"),
            (6, 50, "NORTE"),
            (7, None, "SUL"),
        ],
        "dim_membros": [
            (member_id, *member) for member_id, member in enumerate(members, 101)
        ],
        "dim_regional_cidade": [
            (500, 108, 101, None, date(2022, 3, 1), None, True),
            *[
                (
                    bridge_id,
                    random_choice(*range(108, 116)),
                    random_choice(101, 102, 103),
                    None,
                    random_choice(
                        date(2023, 1, 1), random_date(date(2021, 6, 1), 1700)
                    ),
                    random_date(date(2022, 6, 1), 1900, null_rate=0.3),
                    False,
                )
                for bridge_id in range(501, 540)
            ],
            (540, 109, 102, None, date(2021, 1, 1), None, True),
            (541, 110, 102, None, None, None, True),
            (542, 110, 103, None, date(2024, 1, 1), None, True),
            (543, 111, None, None, date(2024, 1, 1), None, True),
            (544, 112, 103, None, date(2024, 1, 1), None, None),
        ],
    }
