"""Source table schemas and the readers that enforce them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.columns import resolve_columns, strict_cast
from tallyhouse.sources import storage

SCHEMAS: dict[str, dict[str, str]] = {
    # Files from the ledger inbox, archived with their binary content.
    "planilhas": {
        "arquivo": "string",
        "recebido_em": "timestamp_ntz",
        "conteudo": "binary",
    },
    # Ledger entries: workbook rows with their cells as text.
    "lancamentos": {
        "arquivo": "string",
        "linha": "bigint",
        "recebido_em": "timestamp_ntz",
        "documento": "string",
        "conta": "string",
        "cidade_apos_rateio": "string",
        "data_lancamento": "string",
        "total_re": "string",
        "historico": "string",
        "observacao": "string",
    },
    # Chart of accounts.
    "plano_contas": {
        "linha": "bigint",
        "conta": "string",
        "item_da_dre": "string",
        "detalhes_do_item_da_dre": "string",
        "natureza": "string",
    },
    # Later versions of the chart of accounts, as workbook files.
    "planilhas_plano": {
        "arquivo": "string",
        "recebido_em": "timestamp_ntz",
        "conteudo": "binary",
    },
    # Budget lines.
    "orcamento": {
        "mes": "date",
        "id_item": "bigint",
        "id_regional": "bigint",
        "valor_orcado": AMOUNT_TYPE,
    },
    # CRM snapshots: one row per contract package per day.
    "pacotesdiarios": {
        "dataposicao": "date",
        "idcontrato": "bigint",
        "descricaosituacaocontrato": "string",
        "valorpacotedesconto": AMOUNT_TYPE,
    },
    # CRM contracts.
    "contratos": {"id": "bigint", "cidade": "bigint", "codigodocliente": "bigint"},
    # CRM customers, numbered within each city.
    "clientes": {
        "cidade": "bigint",
        "codigocliente": "bigint",
        "nome": "string",
        "cpf_cnpj": "string",
    },
    # CRM invoices.
    "docreceber": {
        "id": "bigint",
        "codigodacidade": "bigint",
        "cliente": "bigint",
        "d_datafaturamento": "date",
        "valordocumento": AMOUNT_TYPE,
        "boletoequipamento": "int",
        "reparcelamento": "int",
    },
    # CRM cities.
    "cidade": {
        "id": "bigint",
        "codigodacidade": "bigint",
        "nomedacidade": "string",
        "codigo_regional": "bigint",
    },
    # CRM regions.
    "regional": {"id": "bigint", "codigo": "bigint", "descricao": "string"},
    # Members of the warehouse's six flat dimensions, unioned into one table.
    "dim_membros": {
        "id_membro": "bigint",
        "dimensao": "string",
        "nome": "string",
        "id_crm": "bigint",
    },
    # City-to-region bridge table with version history (SCD Type 2).
    "dim_regional_cidade": {
        "id_regcid": "bigint",
        "id_cidade": "bigint",
        "id_regional": "bigint",
        "id_tempo": "bigint",
        "vigente_de": "date",
        "vigente_ate": "date",
        "flag_atual": "boolean",
    },
}

# Flat dimensions, stored either in ``dim_membros`` or in separate ``dim_<name>`` tables.
LABEL_DIMENSIONS = ("conta", "item", "detalhe", "natureza")
PLACE_DIMENSIONS = ("cidade", "regional")
DIMENSIONS = (*LABEL_DIMENSIONS, *PLACE_DIMENSIONS)

# Accepted aliases for dimension key columns, in order of preference.
COLUMN_ALIASES: dict[str, dict[str, tuple[str, ...]]] = {
    "dim_membros": {"id_membro": ("id",), "id_crm": ("crm_id", "id_origem")},
    "dim_regional_cidade": {"id_regcid": ("id",)},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def resolve_column_names(spark: SparkSession, path: str, table: str) -> list[str]:
    """Resolve the table's declared columns to their names in the files at ``path``.

    Fails on a missing column, which Spark would otherwise fill with nulls.
    """
    storage.require_path(spark, path, f"table {table}")
    declared_columns = list(SCHEMAS[table])
    source_columns = storage.read_parquet_columns(spark, path)
    if source_columns is None:
        return declared_columns
    return resolve_columns(
        source_columns, declared_columns, f"table {table}", COLUMN_ALIASES.get(table)
    )


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files as the named table, with its declared column names and types."""
    schema = SCHEMAS[table]
    source_schema = dict(zip(resolve_column_names(spark, path, table), schema.values()))
    df = spark.read.schema(to_ddl(source_schema)).parquet(path)
    return df.selectExpr(
        *[f"`{source}` AS {name}" for source, name in zip(source_schema, schema)]
    )


def read_dimension(spark: SparkSession, path: str, dimension: str) -> DataFrame:
    """Read a dimension table as ``dim_membros`` rows. Only cities and regions need a CRM ID."""
    description = f"table dim_{dimension}"
    storage.require_path(spark, path, description)
    aliases = COLUMN_ALIASES["dim_membros"] | {
        "id_membro": (f"id_{dimension}", "id"),
        "nome": (f"nome_{dimension}", dimension),
    }
    required_columns = [
        "id_membro",
        "nome",
        *["id_crm"] * (dimension in PLACE_DIMENSIONS),
    ]
    df = spark.read.parquet(path)
    source_columns = [
        f"`{name}`"
        for name in resolve_columns(df.columns, required_columns, description, aliases)
    ]
    exprs = {
        "dimensao": f"'{dimension}'",
        "id_crm": "bigint(NULL)",
        **dict(zip(required_columns, source_columns)),
    }
    renamed_df = df.selectExpr(*[f"{expr} AS {name}" for name, expr in exprs.items()])
    return strict_cast(renamed_df, SCHEMAS["dim_membros"], description)
